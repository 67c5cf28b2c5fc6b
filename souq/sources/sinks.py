"""Writers for next tables and exported documents."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table as Parquet to a new location (tables are never changed in place).

    Orders are best partitioned by month of ``created_at`` so report periods
    prune whole folders.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export_json(df: DataFrame, path: str) -> None:
    """Write each row as one JSON document per line, keeping NULL fields."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def write_bucketed(df: DataFrame, table: str, by: str, buckets: int) -> None:
    """Write a new catalog table dealt over ``buckets`` by the column ``by``.

    Tables with equal ``buckets`` join on those columns without a shuffle.
    """
    df.repartition(buckets, by).write.bucketBy(buckets, by).sortBy(by).saveAsTable(table)
