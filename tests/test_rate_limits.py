"""Request limits replayed one request at a time, and by the library."""

import datetime as dt
import random

import duckdb

from shop_support import rows_shuffled
from souq.operators import rate_limits
from souq.sources.tables import Tables

AUTH = ("/api/auth/login", "/api/auth/register", "/api/auth/admin-login")


def replay(log, general, auth):
    """Rows ``seq, received_at, client, method, path`` one by one: ``{(client, limit, start): [hits, refused]}``."""
    windows, current = {}, {}
    for seq, at, client, method, path in sorted(set(log), key=lambda r: (r[1], r[0])):
        if not path.startswith("/api/"):
            continue
        limits = [("general", general)]
        if method == "POST" and path.split("?")[0] in AUTH:
            limits.append(("auth", auth))
        for name, allowed in limits:
            start = current.get((client, name))
            if start is None or at >= start + dt.timedelta(minutes=15):
                start = current[client, name] = at
            counts = windows.setdefault((client, name, start), [0, 0])
            counts[0] += 1
            if counts[0] > allowed:
                counts[1] += 1
                break
    return windows


def _check(spark, log, frame, **limits):
    got = rate_limits.replay_rate_limits(frame, **limits).collect()
    assert {(r.client, r.limit_name, r.window_start): [r.hits, r.refused] for r in got} == replay(log, limits.get("general", 200), limits.get("auth", 10))
    assert len(got) == len({(r.client, r.limit_name, r.window_start) for r in got})


def test_request_log(spark, sf_dir):
    log = duckdb.sql(f"SELECT seq, received_at, client, method, path FROM '{sf_dir}/request_log.parquet'").fetchall()
    _check(spark, log, Tables(spark, sf_dir).request_log, general=20, auth=2)


def test_one_client_with_most_of_the_log(spark):
    """Made-up requests: one client never pauses, others ask exactly when a window ends."""
    rng, start = random.Random(2), dt.datetime(2026, 7, 1, 23, 50)
    log = [(i, start + dt.timedelta(seconds=rng.randint(0, 200_000)), "busy", "POST", rng.choice(["/api/auth/login?x=1", "/api/products", "/home"])) for i in range(3000)]
    log += [(9000 + i, start + dt.timedelta(minutes=15 * i), "exact", "GET", "/api/orders") for i in range(9)]
    log += [(9100 + i, start + dt.timedelta(minutes=5), "at once", "POST", "/api/auth/login") for i in range(9)]
    frame = spark.createDataFrame([*log, *log[:50]], "seq bigint, received_at timestamp_ntz, client string, method string, path string")
    _check(spark, log, frame.repartition(5), general=9, auth=3)
    assert rate_limits.replay_rate_limits(frame.limit(0)).count() == 0


def test_steps_dont_grow_with_the_log(spark):
    """Made-up requests of one client that never pauses, for an hour and for twenty days."""
    steps = []
    for hours in (1, 480):
        log = [(i, dt.datetime(2026, 7, 1) + dt.timedelta(minutes=10 * i), "busy", "GET", "/api/orders") for i in range(6 * hours)]
        frame = spark.createDataFrame(log, "seq bigint, received_at timestamp_ntz, client string, method string, path string")
        spark.sparkContext.setJobGroup(f"replay-{hours}", "replay")
        _check(spark, log, frame)
        steps.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"replay-{hours}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < steps[1] <= steps[0] + 3


def test_requests_without_client_or_time(spark):
    """Made-up requests: a client that isn't known is still one client, and requests without a time share a window without a start."""
    start = dt.datetime(2026, 7, 1, 23, 40)
    log = [(i, start + dt.timedelta(minutes=7 * i), client, "POST", "/api/auth/login") for i, client in enumerate([None, "a", "b"] * 60)]
    timeless = [(900 + i, None, client, "POST", "/api/auth/login") for i, client in enumerate([None, "a", "a", "a"])]
    frame = spark.createDataFrame([*log, *timeless, *log[:9], *timeless], "seq bigint, received_at timestamp_ntz, client string, method string, path string")
    want = replay(log, 2, 1) | {(None, "general", None): [1, 0], (None, "auth", None): [1, 0], ("a", "general", None): [3, 1], ("a", "auth", None): [2, 1]}
    got = rate_limits.replay_rate_limits(frame, general=2, auth=1).collect()
    assert {(r.client, r.limit_name, r.window_start): [r.hits, r.refused] for r in got} == want and len(got) == len(want)


def test_each_request_is_sent_twice_at_most(spark):
    """Made-up requests that each open a window: finding it takes no rows for the windows themselves."""
    log = [(i, dt.datetime(2026, 7, 1) + dt.timedelta(minutes=20 * i), "steady") for i in range(2000)]
    placed = rate_limits.in_windows(spark.createDataFrame(log, "seq bigint, received_at timestamp_ntz, client string"))
    assert all(r.window_start == r.received_at and r.hit == 1 for r in placed.collect())
    assert 2 * len(log) <= rows_shuffled(placed) < 2.5 * len(log)
