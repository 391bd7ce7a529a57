"""Calendar and duration features from trace times.

Trace times are integers counted from the trace clock's origin, taken as
1970-01-01 00:00 UTC (a Thursday).  Hour, weekday and position in the week
are derived by integer arithmetic on the epoch value, so the result does not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS_PER_SECOND: dict[str, int] = {"s": 1, "ms": 1_000, "us": 1_000_000, "ns": 1_000_000_000}
SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 604_800
# Largest and smallest instants a Spark timestamp can hold, in microseconds.
MAX_TIMESTAMP_MICROS = 253_402_300_799_999_999  # 9999-12-31 23:59:59.999999
MIN_TIMESTAMP_MICROS = -62_135_596_800_000_000  # 0001-01-01 00:00:00
PEAK_FIRST_HOUR, PEAK_LAST_HOUR = 9, 17


def _per_second(unit: str) -> int:
    try:
        return UNITS_PER_SECOND[unit]
    except KeyError as exc:
        raise ValueError(f"unknown time unit {unit!r}; use one of {sorted(UNITS_PER_SECOND)}") from exc


def to_seconds(t: Column, unit: str = "us") -> Column:
    """Epoch value as fractional seconds (double)."""
    return t.cast("double") / F.lit(float(_per_second(unit)))


def whole_seconds(t: Column, unit: str = "us") -> Column:
    """Epoch value floored to whole seconds (long), exact for any long."""
    per = _per_second(unit)
    if per == 1:
        return t.cast("long")
    return _floor_div(t, per)


def _floor_div(t: Column, divisor: int) -> Column:
    # Integer floor division that stays exact for the full long range.
    # ``div`` truncates toward zero; step down once for negative remainders.
    t = t.cast("long")
    d = F.lit(divisor).cast("long")
    truncated = F.call_function("div", t, d)
    return truncated - F.when((t < 0) & (F.pmod(t, d) != 0), F.lit(1)).otherwise(F.lit(0))


def to_timestamp(t: Column, unit: str = "us") -> Column:
    """UTC timestamp of an epoch value; null when outside Spark's range."""
    per = _per_second(unit)
    if per >= 1_000_000:
        micros = _floor_div(t, per // 1_000_000)
        in_range = t.isNotNull()
    else:
        factor = 1_000_000 // per
        in_range = t.between(MIN_TIMESTAMP_MICROS // factor, MAX_TIMESTAMP_MICROS // factor)
        micros = t * F.lit(factor)
    guarded = F.when(
        in_range & micros.between(MIN_TIMESTAMP_MICROS, MAX_TIMESTAMP_MICROS), micros
    )
    return F.timestamp_micros(guarded)


def hour_of_day(t: Column, unit: str = "us") -> Column:
    sec = whole_seconds(t, unit)
    return (F.pmod(sec, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def day_of_week(t: Column, unit: str = "us") -> Column:
    """Weekday with Monday 0 ... Sunday 6 (day 0 of the epoch is a Thursday)."""
    sec = whole_seconds(t, unit)
    days = _floor_div(sec, SECONDS_PER_DAY)
    return F.pmod(days + F.lit(3), F.lit(7)).cast("int")


def peak_flag(hour: Column) -> Column:
    return hour.between(PEAK_FIRST_HOUR, PEAK_LAST_HOUR).cast("int")


def time_of_week(t: Column, unit: str = "us") -> Column:
    """Whole seconds since the start of the (Thursday-based) week, never negative."""
    return F.pmod(whole_seconds(t, unit), F.lit(SECONDS_PER_WEEK)).cast("long")


def day_number(t: Column, unit: str = "us") -> Column:
    """Whole days since the epoch (floor)."""
    return _floor_div(t, _per_second(unit) * SECONDS_PER_DAY)


def duration_seconds(start: Column, end: Column, unit: str = "us") -> Column:
    """max((end - start) / unit, 0); 0 when either side is null.

    The difference is taken exactly in long arithmetic; only if it would
    overflow (a still-running end far from a negative start) is it taken in
    double precision instead.
    """
    diff = F.try_subtract(end, start)
    as_double = F.coalesce(diff.cast("double"), end.cast("double") - start.cast("double"))
    secs = as_double / F.lit(float(_per_second(unit)))
    return F.coalesce(F.greatest(secs, F.lit(0.0)), F.lit(0.0))


def timestamp_seconds(ts: Column) -> Column:
    """Unix seconds (double) of a timestamp."""
    return F.unix_micros(ts).cast("double") / F.lit(1e6)


def timestamp_hour(ts: Column) -> Column:
    return hour_of_day(F.unix_micros(ts), "us")


def timestamp_weekday(ts: Column) -> Column:
    return day_of_week(F.unix_micros(ts), "us")


def timestamp_time_of_week(ts: Column) -> Column:
    return time_of_week(F.unix_micros(ts), "us")
