"""Visits to the shop, cut from the request log by pauses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souq.functions.columns import count_where

# Requests further apart than this belong to different visits.
PAUSE = "30 minutes"


def shopping_sessions(log: DataFrame, pause: str = PAUSE) -> DataFrame:
    """One row per visit: a client's requests without a gap of more than ``pause``.

    A client may send a large share of all requests, so its requests are first
    joined up within each hour, and only those pieces (a few an hour) are put
    in order per client.  Repeated records count once.
    """
    gap = F.expr(f"INTERVAL {pause}")
    path = F.split_part("path", F.lit("?"), F.lit(1))
    hourly = log.withColumn("hour", F.date_trunc("hour", "received_at")).repartition("client", "hour").dropDuplicates(["client", "hour", "seq"])
    own = Window.partitionBy("client", "hour").orderBy("received_at", "seq")
    breaks = F.col("received_at") > F.lag("received_at").over(own) + gap
    pieces = (
        hourly.withColumn("breaks", F.coalesce(breaks, F.lit(False)).cast("int"))
        .withColumn("piece", F.sum("breaks").over(own))
        .groupBy("client", "hour", "piece")
        .agg(
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
            F.count("*").alias("requests"),
            count_where((F.col("method") == "GET") & path.rlike(r"^/api/products/[^/]+\z")).alias("product_views"),
            count_where((F.col("method") == "POST") & (path == "/api/orders")).alias("orders_sent"),
        )
    )
    order = Window.partitionBy("client").orderBy("started_at")
    starts = F.coalesce(F.col("started_at") > F.lag("ended_at").over(order) + gap, F.lit(True))
    visits = pieces.withColumn("starts", starts.cast("int")).withColumn("visit_no", F.sum("starts").over(order))
    return visits.groupBy("client", "visit_no").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(c).alias(c) for c in ("requests", "product_views", "orders_sent")),
    )


SHOPPING_SESSIONS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (seq) seq, client, received_at, method, split_part(path, '?', 1) AS p FROM request_log),
g AS (
  SELECT *, CASE WHEN received_at <= lag(received_at) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
  FROM r WINDOW w AS (PARTITION BY client ORDER BY received_at, seq)),
v AS (SELECT *, sum(new) OVER (PARTITION BY client ORDER BY received_at, seq) AS visit_no FROM g)
SELECT client, CAST(visit_no AS BIGINT) AS visit_no, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS requests,
  count(*) FILTER (WHERE method = 'GET' AND regexp_full_match(p, '/api/products/[^/]+')) AS product_views,
  count(*) FILTER (WHERE method = 'POST' AND p = '/api/orders') AS orders_sent
FROM v GROUP BY client, visit_no
"""
