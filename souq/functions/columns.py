"""Column expressions shared by the operators.

All helpers build Catalyst expressions, so they run inside whole-stage codegen
on the executors; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from souq.schemas import TOTAL

# White space as JavaScript's String.prototype.trim understands it: ASCII
# space and controls, no-break space, ogham mark, the U+2000 spaces, line and
# paragraph separators, narrow no-break, math space, ideographic space, BOM.
JS_SPACE_CLASS = (
    r"[ \t\n\x{0B}\f\r\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}\x{FEFF}]"
)
_JS_TRIM = rf"^{JS_SPACE_CLASS}+|{JS_SPACE_CLASS}+$"

# Arabic spelling folding used for matching city names: alef with hamza
# above, alef with hamza below and alef with madda become bare alef; teh
# marbuta becomes heh; yeh becomes alef maksura.
ARABIC_FOLD_FROM = "أإآةي"
ARABIC_FOLD_TO = "اااهى"


# ISO-8601 calendar date, optionally followed by a time and zone.
ISO_DATE_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"
)


def matches(col: Column, pattern: str) -> Column:
    return F.coalesce(col.rlike(pattern), F.lit(False))


def is_iso_date(col: Column) -> Column:
    """True for an ISO-8601 date (optionally with a time) naming a real calendar day."""
    return matches(col, ISO_DATE_PATTERN) & F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd").isNotNull()


def js_trim(col: Column) -> Column:
    """Trim outer white space the way JavaScript does (tabs, newlines, NBSP)."""
    return F.regexp_replace(col, _JS_TRIM, "")


def blank_to_null(col: Column) -> Column:
    """NULL for NULL or empty text, else the text."""
    return F.when(col != "", col)


def is_blank(col: Column) -> Column:
    """True when text is NULL or empty after a JavaScript-style trim."""
    return F.coalesce(js_trim(col) == "", F.lit(True))


def fold_arabic(col: Column) -> Column:
    """Fold Arabic letter variants so differently spelled city names match."""
    return F.translate(col, ARABIC_FOLD_FROM, ARABIC_FOLD_TO)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false); 0 when empty."""
    return F.count(F.when(cond, F.lit(1)))


def total(col: Column) -> Column:
    """Decimal sum widened to ``decimal(20,2)``; NULL on empty input."""
    return F.sum(col).cast(TOTAL)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a date, datetime or ISO text."""
    if isinstance(value, _dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def period_start(as_of, days: int) -> _dt.datetime:
    """Midnight that starts a report period of ``days`` days ending at ``as_of``.

    The period has no upper bound.  ``days`` must be an integer; text that is
    not a whole number is refused instead of silently selecting nothing.
    """
    if isinstance(days, bool) or not isinstance(days, int):
        try:
            days = int(str(days).strip())
        except ValueError as exc:
            raise ValueError(f"report period must be a whole number of days: {days!r}") from exc
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of[:10])
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.date()
    start = as_of - _dt.timedelta(days=days)
    return _dt.datetime.combine(start, _dt.time())

