"""Calendar arithmetic on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_WEEK = 7 * 24 * 3600 * 1_000_000
_MICROS_PER_HOUR = 3600 * 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def months_before(ts, months: int) -> Column:
    """``ts`` minus calendar months, keeping the time of day and clamping the day to the
    end of the target month (2024-05-31 10:00 minus 3 months is 2024-02-29 10:00)."""
    return _col(ts) - F.make_ym_interval(F.lit(0), F.lit(months))


def _floor_div(n: Column, d: int) -> Column:
    # Exact integer floor division of a long by a positive constant.
    return ((n - F.pmod(n, F.lit(d))) / F.lit(d)).cast("long")


def week_number(ts, origin) -> Column:
    """Plant week: 168-hour blocks counted from the plant's origin timestamp, week 1
    first. Not calendar weeks: with origin 2024-01-01 10:00, 2024-01-08 09:00 is still
    week 1 and 10:00 is week 2."""
    diff = F.timestamp_diff("MICROSECOND", _col(origin), _col(ts))
    return (_floor_div(diff, _MICROS_PER_WEEK) + 1).cast("int")


def week_start_date(min_date, week) -> Column:
    """First day of a plant week: the origin date plus seven days per week."""
    return F.date_add(_col(min_date), ((_col(week) - 1) * 7).cast("int"))


def whole_hours_between(start, end) -> Column:
    """floor((end - start) in hours), negative when end is earlier."""
    diff = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return _floor_div(diff, _MICROS_PER_HOUR)


def iso_week_monday(ts) -> Column:
    """The Monday (a date) of the ISO week containing ``ts``."""
    d = F.to_date(_col(ts))
    # dayofweek is 1 for Sunday .. 7 for Saturday, so Monday is 0 days back.
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))
