"""Ordering helpers: top-k, per-key ranks and whole-table positions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TAG = "_row_tag"
_PART = "_tag_part"
_OFFSET = "_tag_offset"
_COPIES = 16
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_k(df: DataFrame, n: int | None, *order: Column, offset: int = 0) -> DataFrame:
    """First ``n`` rows in ``order`` after skipping ``offset``; all rows when ``n`` is None.

    Spark plans ``orderBy().limit()`` as TakeOrderedAndProject: each task keeps
    its own best ``n + offset`` rows and only those reach the final merge.
    """
    out = df.orderBy(*order)
    if offset:
        out = out.offset(offset)
    if n is not None:
        out = out.limit(n)
    return out


def rank_within(keys: list[str] | tuple[str, ...], *order: Column) -> Column:
    """1-based ``row_number`` inside each group of ``keys`` in ``order``."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def with_position(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Add a 1-based ``bigint`` position in a total ``order`` over the whole frame.

    A window without ``partitionBy`` would pull every row into one task.  This
    instead sorts with a range exchange (so partitions are balanced and
    ordered), tags each row with its partition and index, counts rows per
    partition, and adds the running count of earlier partitions.  The offsets
    table has one row per sorted partition, so it is bounded by the shuffle
    partition count and safe to broadcast.

    ``order`` must end with a unique key so that the position is deterministic.
    """
    tagged = (
        df.orderBy(*order)
        .withColumn(_TAG, F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    part = F.shiftright(F.col(_TAG), _LOCAL_BITS)
    counts = tagged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_n"))
    # One row per sorted partition: a tiny frame, numbered in a single task.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET)
    )
    local = F.col(_TAG).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    joined = tagged.join(F.broadcast(offsets), part == F.col(_PART))
    return joined.select(
        (F.col(_OFFSET) + local + F.lit(1)).cast("bigint").alias(name), *df.columns
    )


def rank_in_groups(
    df: DataFrame, keys: list[str], *order: Column, name: str = "rank"
) -> DataFrame:
    """1-based rank of each row inside its ``keys`` group, with no limit.

    A plain ``Window.partitionBy(keys)`` sorts a whole group in one task, which
    stalls when one key holds a large share of the rows.  Here rows get a
    global position in ``(keys, order)``; the range exchange behind it splits
    a hot group across many tasks.  A group's rank is then its position minus
    the group's first position.  The per-group minimum is a partial
    aggregate, so no group is gathered in one place.
    """
    pos_name = "_global_pos"
    positioned = with_position(df, *[F.col(k).asc_nulls_first() for k in keys], *order, name=pos_name)
    firsts = positioned.groupBy(*keys).agg(F.min(pos_name).alias("_first_pos"))
    # Each group's first position is repeated, and its rows are dealt over the copies.
    copy = F.explode(F.sequence(F.lit(0), F.lit(_COPIES - 1)))
    firsts = firsts.select(*[F.col(k).alias(f"_grp_{k}") for k in keys], "_first_pos", copy.alias("_copy"))
    cond = [F.col(k).eqNullSafe(F.col(f"_grp_{k}")) for k in keys]
    joined = positioned.join(firsts, [*cond, F.col(pos_name) % _COPIES == F.col("_copy")])
    return joined.select(
        *[F.col(k) for k in keys],
        (F.col(pos_name) - F.col("_first_pos") + F.lit(1)).cast("int").alias(name),
        *[F.col(c) for c in df.columns if c not in keys],
    )


@dataclass(frozen=True)
class SortKey:
    """One column of a listing's order; ``missing`` stands in for nulls."""

    column: str
    descending: bool = False
    nulls_first: bool = True
    missing: Any = None

    def value(self) -> Column:
        return F.col(self.column) if self.missing is None else F.coalesce(self.column, F.lit(self.missing))

    def order(self) -> Column:
        way = "desc" if self.descending else "asc"
        return getattr(self.value(), f"{way}_nulls_{'first' if self.nulls_first else 'last'}")()

    def same_and_later(self, last: Any) -> tuple[Column, Column]:
        """Whether a row has the value ``last``, and whether it comes after it."""
        last, value = self.missing if last is None else last, self.value()
        if last is None:
            return value.isNull(), value.isNotNull() if self.nulls_first else F.lit(False)
        later = value < F.lit(last) if self.descending else value > F.lit(last)
        return value.eqNullSafe(F.lit(last)), F.coalesce(later, F.lit(not self.nulls_first))


def rows_after(df: DataFrame, keys: list[SortKey], last: Mapping[str, Any]) -> DataFrame:
    """Rows that come after the row ``last`` in the order of ``keys``, whose last key is unique."""
    found, tied = F.lit(False), F.lit(True)
    for key in keys:
        same, later = key.same_and_later(last[key.column])
        found, tied = found | (tied & later), tied & same
    return df.where(found)


def listing(df: DataFrame, keys: list[SortKey], limit: int | None = None, offset: int = 0, after: Mapping[str, Any] | None = None) -> DataFrame:
    """``df`` numbered by ``position`` in the order of ``keys``; a page of it when ``limit`` is given.

    A page starts after ``offset`` rows, or after the row ``after``: the last row
    of the page before, as a mapping.  That way no page sorts the rows of those
    before it.
    """
    order = [key.order() for key in keys]
    if limit is None and not offset and after is None:
        return with_position(df, *order)
    first = offset if after is None else after["position"]
    page = top_k(df, limit, *order, offset=offset) if after is None else top_k(rows_after(df, keys, after), limit, *order)
    # A page is bounded by ``limit``; numbering it in one task is cheap.
    number = (F.row_number().over(Window.orderBy(*order)) + F.lit(first)).cast("bigint")
    return page.select(number.alias("position"), *df.columns)
