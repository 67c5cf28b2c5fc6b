"""Request-rate audit over the request log.

Requests are counted per client in clock-aligned tumbling windows of their
arrival time.  ``over_quota`` is how far a window exceeds the limit.  A
record delivered twice (same ``seq``) counts once.  Counting is a partial
aggregation, so a client sending a large share of all requests is pre-summed
in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (window, limit) of the shop's limiters: general API traffic, sign-in and
# sign-up attempts, and the strict limiter for sensitive endpoints.
GENERAL_LIMIT = ("15 minutes", 200)
AUTH_LIMIT = ("15 minutes", 10)
STRICT_LIMIT = ("1 hour", 20)
# The same limiters with the shop's development settings.
DEVELOPMENT_LIMITS = {
    "general": ("15 minutes", 2000),
    "auth": ("15 minutes", 100),
    "strict": ("1 hour", 500),
}
PRODUCTION_LIMITS = {"general": GENERAL_LIMIT, "auth": AUTH_LIMIT, "strict": STRICT_LIMIT}


def limiter(name: str, environment: str = "production") -> tuple[str, int]:
    """``(window, max_hits)`` of a named limiter in ``production`` or ``development``."""
    presets = PRODUCTION_LIMITS if environment == "production" else DEVELOPMENT_LIMITS
    return presets[name]


# Paths of the sign-in and sign-up endpoints.
AUTH_PATHS = ("/api/auth/login", "/api/auth/register", "/api/auth/admin-login")


def api_requests() -> Column:
    return F.col("path").startswith("/api/")


def auth_attempts() -> Column:
    bare_path = F.split(F.col("path"), r"\?", 2).getItem(0)
    return (F.col("method") == "POST") & bare_path.isin(list(AUTH_PATHS))


def window_counts(log: DataFrame, window: str, max_hits: int) -> DataFrame:
    """``client, window_start, window_end, hits, over_quota`` for rows of ``log``."""
    counted = log.groupBy("client", F.window("received_at", window).alias("w")).agg(F.count(F.lit(1)).alias("hits"))
    return counted.select(
        "client",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "hits",
        F.greatest(F.col("hits") - F.lit(max_hits), F.lit(0)).cast("bigint").alias("over_quota"),
    )


def request_quota(log: DataFrame, window: str = GENERAL_LIMIT[0], max_hits: int = GENERAL_LIMIT[1], which: Column | None = None) -> DataFrame:
    """Per-client window counts of the requests ``which`` selects (API paths by default)."""
    selected = log.where(api_requests() if which is None else which).dropDuplicates(["seq"])
    return window_counts(selected, window, max_hits)


def auth_request_quota(log: DataFrame) -> DataFrame:
    return request_quota(log, AUTH_LIMIT[0], AUTH_LIMIT[1], auth_attempts())


def strict_request_quota(log: DataFrame) -> DataFrame:
    return request_quota(log, STRICT_LIMIT[0], STRICT_LIMIT[1])


def _quota_sql(filter_sql: str, minutes: int, limit: int) -> str:
    return f"""
WITH r AS (SELECT DISTINCT ON (seq) seq, received_at, client FROM request_log WHERE {filter_sql}),
w AS (SELECT client, time_bucket(INTERVAL '{minutes} minutes', received_at) AS window_start FROM r)
SELECT client, window_start, window_start + INTERVAL '{minutes} minutes' AS window_end, count(*) AS hits,
  greatest(count(*) - {limit}, 0) AS over_quota
FROM w GROUP BY client, window_start
"""


REQUEST_QUOTA_SQL = _quota_sql("starts_with(path, '/api/')", 15, 200)
STRICT_REQUEST_QUOTA_SQL = _quota_sql("starts_with(path, '/api/')", 60, 20)
AUTH_REQUEST_QUOTA_SQL = _quota_sql(
    "method = 'POST' AND split_part(path, '?', 1) IN ('/api/auth/login', '/api/auth/register', '/api/auth/admin-login')",
    15,
    10,
)
