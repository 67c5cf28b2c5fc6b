"""Join helpers: a size check before broadcasting, and lookups that spread hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows shipped to every task by broadcast_if_small.
BROADCAST_ROW_LIMIT = 100_000
# Keys that spread_lookup spreads; any other key holds less than a thousandth of the rows.
BUSY_KEYS = 1_000


def fits(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it is small.

    Above the limit the frame is returned unchanged, and Spark plans a
    shuffle join on statistics (AQE can still switch to broadcast at runtime).
    """
    return F.broadcast(df) if fits(df, max_rows) else df


def spread_lookup(rows: DataFrame, lookup: DataFrame, key: str, by: str, copies: int = 16) -> DataFrame:
    """Left join of ``rows`` with ``lookup`` on ``key``, where a few keys hold many of the rows.

    ``lookup`` (unique keys) is repeated ``copies`` times for the busiest keys
    only, and their rows each pick a copy by a hash of their ``by`` column, so
    they go to as many tasks.  Rows without a key are dealt out likewise.
    """
    busy = rows.where(F.col(key).isNotNull()).groupBy(key).count().orderBy(F.desc("count"), key).limit(BUSY_KEYS)
    busy = F.broadcast(busy.select(key, F.lit(True).alias("_busy")))
    spread = F.when(F.col("_busy") | F.col(key).isNull(), F.pmod(F.xxhash64(by), F.lit(copies)).cast("int")).otherwise(0)
    dealt = rows.join(busy, key, "left").withColumn("_copy", spread).drop("_busy")
    places = F.when(F.col("_busy"), F.sequence(F.lit(0), F.lit(copies - 1))).otherwise(F.array(F.lit(0)))
    repeated = lookup.join(busy, key, "left").withColumn("_copy", F.explode(places)).drop("_busy")
    return dealt.join(repeated, [key, "_copy"], "left").drop("_copy")
