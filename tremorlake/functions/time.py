"""Event-time expressions.

``time`` is epoch milliseconds; ``dt`` is the same instant as a zone-less UTC
wall clock value.  Every expression here works on ``TIMESTAMP_NTZ`` values and
integer arithmetic, so results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch() -> Column:
    """1970-01-01 00:00:00 as a zone-less timestamp."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")

# Epoch milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999,
# the range a timestamp can hold.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

MS_PER_DAY = 86_400_000


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to ``TIMESTAMP_NTZ``, keeping the milliseconds.

    Values outside the timestamp range give NULL instead of an overflow error.
    """
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS),
                  F.timestamp_add("MILLISECOND", ms, _epoch()))


def epoch_ms_to_second(ms: Column) -> Column:
    """Epoch milliseconds truncated toward zero to whole seconds, as a timestamp.

    ``ms - ms % 1000`` is integer arithmetic (the remainder takes the sign of
    the dividend), so this is ``time div 1000`` seconds after the epoch.
    """
    whole = ms - ms % F.lit(1000)
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS),
                  F.timestamp_add("MILLISECOND", whole, _epoch()))


def ntz_literal(value: _dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of every time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def timestamp_to_epoch_ms(ts: Column) -> Column:
    """Inverse of :func:`epoch_ms_to_timestamp` for ``TIMESTAMP_NTZ`` input."""
    return F.timestamp_diff("MILLISECOND", _epoch(), ts)


def epoch_ms_to_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def event_date(dt: Column) -> Column:
    """Calendar date of a zone-less timestamp, as stored."""
    return F.to_date(dt)


def lookback_window(as_of: _dt.date, days: int) -> tuple[_dt.datetime, _dt.datetime]:
    """The transform window ``[as_of - days, as_of + 1 day]`` at midnight.

    The window covers ``days + 1`` calendar dates; its upper bound is the
    midnight after ``as_of``.
    """
    as_of = _as_date(as_of)
    lo = _dt.datetime.combine(as_of - _dt.timedelta(days=days), _dt.time())
    hi = _dt.datetime.combine(as_of + _dt.timedelta(days=1), _dt.time())
    return lo, hi


def window_epoch_bounds(as_of: _dt.date, days: int) -> tuple[int, int]:
    """Inclusive epoch-ms bounds of the rows the transform selects.

    The select compares the event time truncated to seconds, so it admits up
    to 999 ms past the upper bound.  Comparing the bare ``time`` column keeps
    the predicate pushable to the Parquet scan.
    """
    lo, hi = lookback_window(as_of, days)
    return _to_ms(lo), _to_ms(hi) + 999


def _to_ms(ts: _dt.datetime) -> int:
    delta = ts - _dt.datetime(1970, 1, 1)
    return (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def _pad(c: Column, width: int) -> Column:
    return F.lpad(c.cast("string"), width, "0")


def format_day(dt: Column) -> Column:
    """``yyyy-MM-dd``; NULL stays NULL."""
    return F.when(dt.isNotNull(), F.concat_ws("-", _pad(F.year(dt), 4), _pad(F.month(dt), 2), _pad(F.dayofmonth(dt), 2)))


def format_file_day(dt: Column) -> Column:
    """``yyyy_MM_dd``, the form used in snapshot names; NULL stays NULL."""
    return F.when(dt.isNotNull(),
                  F.concat_ws("_", _pad(F.year(dt), 4), _pad(F.month(dt), 2), _pad(F.dayofmonth(dt), 2)))


def format_stamp(dt: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``; fractional seconds are cut off, never rounded."""
    clock = F.concat_ws(":", _pad(F.hour(dt), 2), _pad(F.minute(dt), 2),
                        _pad(F.second(dt), 2))
    return F.when(dt.isNotNull(), F.concat_ws(" ", format_day(dt), clock))
