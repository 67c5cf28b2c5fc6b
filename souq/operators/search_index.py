"""Substring search through an index of three-letter sequences.

A search term is found only in texts that hold all its trigrams.  The index lists
the rows of each trigram; a search reads those of the rarest one, and the usual
search then confirms them.  Terms without three letters in a row scan the table.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souq.sources.sinks import write_table

_PARTS = 64
INDEX_DDL = "gram string, id bigint, part int"


def trigrams(text: Column) -> Column:
    """The different trigrams of a text in lower case; none for shorter texts."""
    low = F.lower(text)
    starts = F.when(F.length(low) >= 3, F.sequence(F.lit(1), F.length(low) - 2))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(low, i, F.lit(3))))


def literal_parts(term: str) -> list[str]:
    """The stretches of a search term between its wildcards ``%`` and ``_``; a backslash makes the next character plain."""
    parts = [""]
    for plain, wildcard, other in re.findall(r"\\([%_\\])|([%_])|([^%_\\])", term):
        if wildcard:
            parts.append("")
        else:
            parts[-1] += plain or other
    return [part for part in parts if part]


def _part(gram: Column) -> Column:
    return F.pmod(F.hash(gram), F.lit(_PARTS))


def write_index(table: DataFrame, columns: list[str], path: str) -> None:
    """Index the text ``columns`` of ``table`` (with ``id``) for searches, at a new ``path``."""
    grams = F.explode(F.array_distinct(F.flatten(F.array_compact(F.array(*(trigrams(F.col(c)) for c in columns))))))
    rows = table.select("id", grams.alias("gram")).withColumn("part", _part(F.col("gram")))
    # A common trigram is in many rows, so ids share in dealing them out; within a file a trigram's rows lie together.
    dealt = rows.repartition("part", F.pmod(F.hash("id"), F.lit(8))).sortWithinPartitions("part", "gram")
    write_table(dealt.select("gram", "id", "part"), path, ["part"])


def candidates(spark: SparkSession, path: str, term: str) -> DataFrame | None:
    """``id`` of the rows that can hold ``term``, or None where the index can't tell."""
    parts = [F.lit(part) for part in literal_parts(term)]
    if not parts:
        return None
    asked = spark.range(1).select(F.array_distinct(F.flatten(F.array_compact(F.array(*map(trigrams, parts))))).alias("grams")).select("grams", F.transform("grams", _part).alias("parts")).first()
    if not asked.grams:
        return None
    index = spark.read.schema(INDEX_DDL).parquet(path)
    held = index.where(F.col("part").isin(asked.parts) & F.col("gram").isin(asked.grams)).groupBy("part", "gram").count().collect()
    if len(held) < len(asked.grams):
        return index.where(F.lit(False)).select("id")
    rarest = min(held, key=lambda row: (row["count"], row.gram))
    return index.where((F.col("part") == rarest.part) & (F.col("gram") == rarest.gram)).select("id")


def indexed_search(table: DataFrame, path: str, term: str, search: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``search(table, term)``, run over the rows that the index at ``path`` leaves."""
    found = candidates(table.sparkSession, path, term)
    return search(table if found is None else table.join(found, "id", "left_semi"), term)
