"""Replay of request limits whose windows start with a client's own requests.

A client's first request opens a window; the first one at or after its end opens
the next.  Where a window starts thus depends on all windows before it, yet no
client is replayed in one task.  Each day of a client is followed from all
requests that may open its first window; those few ways through the days are
then linked, which tells where each day really begins.  Only days with requests
around midnight need that.  Windows never start closer together than they last,
so all starts of a client's day fit in a short list, by which its requests are placed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souq.functions.checkpoints import cut_lineage
from souq.operators.quota import api_requests, auth_attempts

WINDOW_MINUTES = 15
GENERAL_HITS = 200
AUTH_HITS = 10
# Microseconds.
_DAY = 86_400_000_000


def _chained(times: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For the ascending requests of several client days, one after the other: their day's number, microseconds, a
    position that orders them all, and the index of the request that opens the next window (their own if none does that day)."""
    day = np.repeat(np.arange(len(times)), times.value_lengths().to_numpy(zero_copy_only=False))
    at = times.flatten().cast(pa.int64()).to_numpy()
    position = at % _DAY + day * (_DAY + width)
    following = np.searchsorted(position, position + width)
    own = np.arange(len(at))
    return day, at, position, np.where(np.append(day, -1)[following] == day, following, own)


def _ways_through(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """``client, day, at, until``: when the day's last window ends, for every request that may open its first.

    A window from the day before ends within the first ``width`` of the day, so
    those are the requests up to there and the next one.  Days without such early
    requests whose last window ends by midnight touch no other day and are left out.
    """
    for batch in batches:
        day, at, _, last = _chained(batch["times"], width)
        while not np.array_equal(last, farther := last[last]):
            last = farther
        early = at % _DAY < width
        may_open = np.flatnonzero(early | np.append(True, early[:-1] | (day[1:] != day[:-1]))[: len(at)])
        reaches_out = at[last] % _DAY + width > _DAY
        may_open = may_open[np.isin(day[may_open], day[early]) | reaches_out[may_open]]
        keys = batch.select(["client", "day"]).take(pa.array(day[may_open]))
        yield pa.RecordBatch.from_arrays([*keys.columns, pa.array(at[may_open]), pa.array(at[last[may_open]] + width)], ["client", "day", "at", "until"])


def _opened(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """``client, at`` of the requests that open a window, in days whose first window opens at or after ``first``."""
    for batch in batches:
        day, at, position, following = _chained(batch["times"], width)
        now = np.searchsorted(position, batch["first"].to_numpy() % _DAY + np.arange(len(batch)) * (_DAY + width))
        opened = []
        while len(now):
            opened.append(now)
            now = following[now][following[now] != now]
        opened = np.concatenate([np.empty(0, int), *opened])
        yield pa.RecordBatch.from_arrays([batch["client"].take(pa.array(day[opened])), pa.array(at[opened]).cast(pa.timestamp("us"))], ["client", "at"])


def window_starts(requests: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """``client, at`` of every request that opens a window; ``requests`` has ``client, received_at``."""
    width = minutes * 60_000_000
    at = F.col("received_at")
    days = cut_lineage(requests.where(at.isNotNull()).groupBy("client", F.to_date(at).alias("day")).agg(F.sort_array(F.collect_set(at)).alias("times")))
    ways = days.mapInArrow(lambda batches: _ways_through(batches, width), "client string, day date, at long, until long")
    per_day = ways.groupBy("client", "day").agg(F.sort_array(F.collect_list(F.struct("at", "until"))).alias("ways"))
    per_client = per_day.groupBy("client").agg(F.sort_array(F.collect_list(F.struct("day", "ways"))).alias("days"))

    def next_day(so_far: Column, day: Column) -> Column:
        """Adds the way that the day takes: the first that opens after the window before it."""
        way = F.get(F.filter(day["ways"], lambda way: way["at"] >= so_far["until"]), 0)
        return F.struct(
            F.coalesce(way["until"], so_far["until"]).alias("until"),
            F.when(way.isNull(), so_far["firsts"]).otherwise(F.concat(so_far["firsts"], F.array(F.struct(day["day"].alias("day"), way["at"].alias("first"))))).alias("firsts"),
        )

    none = F.struct(F.lit(-(2**63)).cast("long").alias("until"), F.expr("CAST(array() AS array<struct<day: date, first: bigint>>)").alias("firsts"))
    firsts = per_client.select(F.col("client").alias("_client"), F.inline(F.aggregate("days", none, next_day)["firsts"])).withColumnRenamed("day", "_day")
    # A window from the day before holds back the first one only in days with early requests; others begin at midnight.
    early = F.get("times", 0) < F.col("day").cast("timestamp_ntz") + F.make_dt_interval(mins=F.lit(minutes))
    entered = days.where(early).join(firsts, F.col("client").eqNullSafe(F.col("_client")) & (F.col("day") == F.col("_day"))).select("client", "times", "first")
    entered = entered.unionByName(days.where(~early).select("client", "times", F.lit(0).cast("long").alias("first")))
    return cut_lineage(entered.mapInArrow(lambda batches: _opened(batches, width), "client string, at timestamp_ntz"))


def in_windows(requests: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """``requests`` (``client, received_at, seq, ...``) with ``window_start`` and their ``hit`` number in that window."""
    # Unlike a client, a struct of it is never null, so requests without a client find their windows too.
    who = F.struct("client").alias("who")
    days = F.explode(F.array_distinct(F.array(F.to_date("at"), F.to_date(F.col("at") + F.make_dt_interval(mins=F.lit(minutes))))))
    starts = window_starts(requests, minutes).select(who, "at", days.alias("day")).groupBy("who", "day").agg(F.collect_list("at").alias("starts"))
    placed = requests.withColumns({"who": who, "day": F.to_date("received_at")}).drop("client").join(starts, ["who", "day"], "left")
    placed = placed.withColumns({"client": F.col("who.client"), "window_start": F.array_max(F.filter("starts", lambda start: start <= F.col("received_at")))})
    hit = F.row_number().over(Window.partitionBy("client", "window_start").orderBy("received_at", "seq"))
    return placed.select(*requests.columns, "window_start", hit.alias("hit"))


def _per_window(placed: DataFrame, name: str, allowed: int) -> DataFrame:
    hits = placed.groupBy("client", "window_start").agg(F.count("*").alias("hits"))
    return hits.select("client", F.lit(name).alias("limit_name"), "window_start", "hits", F.greatest(F.col("hits") - allowed, F.lit(0)).cast("bigint").alias("refused"))


def replay_rate_limits(log: DataFrame, general: int = GENERAL_HITS, auth: int = AUTH_HITS, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Hits and refusals in every window of the general and the sign-in limit.

    Returns ``client, limit_name, window_start, hits, refused``.  Refused requests
    count as hits but don't prolong a window.  The sign-in limit sees only
    attempts that the general one let through.  A record delivered twice (same
    ``seq``) counts once.
    """
    requests = log.where(api_requests()).select("client", "received_at", "seq", auth_attempts().alias("signs_in")).dropDuplicates(["seq"])
    placed = cut_lineage(in_windows(cut_lineage(requests), minutes))
    attempts = placed.where(F.col("signs_in") & (F.col("hit") <= general)).select("client", "received_at", "seq")
    return _per_window(placed, "general", general).unionByName(_per_window(in_windows(attempts, minutes), "auth", auth))
