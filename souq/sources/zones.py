"""The carrier's delivery-zone list, read from its JSON array form.

The list order matters (the first matching row wins), so each row keeps its
position as ``pos``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ZONE_ENTRY = "array<struct<gov:string,city:string,zone:int,zoneName:string>>"


def load_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array of ``{gov, city, zone, zoneName}`` objects as ``pos, gov, city, zone, zone_name``.

    The list is one small document, so it is read whole and exploded with
    its positions.
    """
    doc = spark.read.text(path, wholetext=True)
    entries = doc.select(F.posexplode(F.from_json("value", ZONE_ENTRY)).alias("pos", "z"))
    return entries.select(
        F.col("pos").cast("int").alias("pos"),
        F.col("z.gov").alias("gov"),
        F.col("z.city").alias("city"),
        F.col("z.zone").alias("zone"),
        F.col("z.zoneName").alias("zone_name"),
    )
