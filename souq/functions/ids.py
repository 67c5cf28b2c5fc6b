"""Ids of new rows, clear of each other and of the ids a table holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souq.functions.checkpoints import cut_lineage
from souq.functions.ordering import with_position


def message_id(seq: Column) -> Column:
    """Id of the one row that a message adds to a table.

    Messages are numbered uniquely and stored ids are positive, so the negated
    number is free, and reruns give the same one.
    """
    return -seq


def with_new_ids(rows: DataFrame, table: DataFrame) -> DataFrame:
    """``rows`` with an ``id`` each, all below every id of ``table``.

    Rows are numbered in the order of their values, so the same rows get the same
    ids however they are spread over tasks.
    """
    lowest = table.agg(F.least(F.min("id"), F.lit(0).cast("bigint"))).first()[0]
    numbered = with_position(rows, *map(F.col, rows.columns), name="_number")
    return cut_lineage(numbered.select(*rows.columns, (F.lit(lowest) - F.col("_number")).alias("id")))
