"""One-row JSON documents assembled from several small result frames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def section(name: str, df: DataFrame, order: Sequence[Column] | None, columns: Sequence[str] = ()) -> DataFrame:
    """One document section as ``(section, payload JSON)``: a list in ``order``, or one object without.

    The section shows ``columns``, by default all of ``df``.

    Sections are bounded (one-row figures or top-k lists), so gathering a
    section's rows into one JSON array touches at most a few rows.
    """
    body: Column = F.to_json(F.struct(*[F.col(c) for c in columns or df.columns]), {"ignoreNullFields": "false"})
    if order is None:
        return df.select(F.lit(name).alias("section"), body.alias("payload"))
    placed = df.select(F.struct(F.row_number().over(Window.orderBy(*order)).alias("n"), body.alias("body")).alias("row"))
    bodies = F.transform(F.sort_array(F.collect_list("row")), lambda row: row["body"])
    return placed.agg(F.lit(name).alias("section"), F.concat(F.lit("["), F.array_join(bodies, ","), F.lit("]")).alias("payload"))


def assemble_document(sections: list[tuple]) -> DataFrame:
    """Fold named sections (arguments of ``section``) into a single JSON document row.

    Each section is reduced to one row first; the union then holds one row
    per section, so the final single-group fold is over a fixed, small count.
    """
    parts = [section(*given) for given in sections]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    pair = F.struct(F.col("section"), F.col("payload"))

    def member(p: Column) -> Column:
        # to_json(array(name)) is '["name"]': the inside is the JSON-quoted key.
        key = F.regexp_extract(F.to_json(F.array(p["section"])), r"^\[(.*)\]$", 1)
        return F.concat(key, F.lit(":"), p["payload"])

    members = F.transform(F.sort_array(F.collect_list(pair)), member)
    return union.agg(F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")).alias("document"))
