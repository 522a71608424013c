"""Date and time expressions.

Look-backs are anchored at an explicit as-of date, never at the clock, so a
rerun over the same data gives the same answer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Document times the jobs accept: a date, optionally with a time after 'T' or
# a blank, optionally followed by 'Z' or a UTC offset, which is ignored.
DOCUMENT_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}))?(?:Z|[+-]\d{2}:?\d{2})?\z")


def ntz_literal(moment: _dt.date | _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, which compares with NTZ columns without a cast."""
    if not isinstance(moment, _dt.datetime):
        moment = _dt.datetime.combine(moment, _dt.time())
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_literal(day: _dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def window_start(as_of: _dt.date, days: int) -> _dt.datetime:
    """Midnight of ``as_of`` minus ``days``: the first moment a look-back keeps."""
    return _dt.datetime.combine(as_of - _dt.timedelta(days=days), _dt.time())


def is_recent(time_col: str | Column, as_of: _dt.date, days: int,
              exclude_future: bool = False) -> Column:
    """True when the time is at or after midnight of ``as_of - days``.

    There is no upper bound unless ``exclude_future``; then the time must also
    fall before midnight of the day after ``as_of``.  Null times are never
    recent (the comparison is null, which a filter drops).
    """
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    cond = c >= ntz_literal(window_start(as_of, days))
    if exclude_future:
        cond = cond & (c < ntz_literal(as_of + _dt.timedelta(days=1)))
    return cond


def days_between(end: Column, start: Column) -> Column:
    """Whole calendar days from ``start`` to ``end``; the time of day is ignored."""
    return F.datediff(F.to_date(end), F.to_date(start))


def days_until(as_of: _dt.date, start: Column) -> Column:
    """Calendar days from the date of ``start`` to ``as_of`` (negative if later)."""
    return F.datediff(date_literal(as_of), F.to_date(start))


def parse_document_time(text: str | Column) -> Column:
    """Read a document's time text as a local date-time (TIMESTAMP_NTZ).

    Accepts 'yyyy-MM-dd', optionally with 'THH:mm:ss' or ' HH:mm:ss', and
    optionally a trailing 'Z' or offset, which is dropped rather than applied.
    Anything else, empty text and impossible dates give null, never an error.
    """
    c = F.col(text) if isinstance(text, str) else text
    # One anchored match decides validity; the parts then sit at fixed positions:
    # the date in characters 1-10 and, after 'T' or a blank, the clock in 12-19.
    has_clock = F.substring(c, 11, 1).isin("T", " ")
    local = F.concat(F.substring(c, 1, 10), F.lit(" "),
                     F.when(has_clock, F.substring(c, 12, 8)).otherwise(F.lit("00:00:00")))
    # try_cast keeps the wall-clock time whatever the session time zone.
    return F.when(c.rlike(DOCUMENT_TIME_PATTERN), local.try_cast("timestamp_ntz"))
