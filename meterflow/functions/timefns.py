"""UTC time arithmetic as column expressions.

Buckets are computed on epoch microseconds, so they are aligned in UTC whatever
the session time zone is, stay inside whole-stage codegen and never need a UDF.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
MINUTE_US = 60 * MICROS
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

UTC = dt.timezone.utc


def parse_instant(value: str | dt.datetime) -> dt.datetime:
    """An aware UTC datetime from ISO text such as ``2025-03-10T00:00:00Z``."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    text = value.strip().replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal for an instant; foldable, so filters on it push down."""
    return F.lit(parse_instant(value)).cast("timestamp")


def width_micros(width: str | int | float | dt.timedelta) -> int:
    """Bucket width in whole microseconds from '15 minutes', '1 hour', 900, ..."""
    if isinstance(width, dt.timedelta):
        return int(width.total_seconds() * MICROS)
    if isinstance(width, (int, float)):
        return int(width * MICROS)
    number, unit = width.strip().split()
    unit = unit.lower().rstrip("s")
    scale = {"microsecond": 1, "millisecond": 1000, "second": MICROS, "minute": MINUTE_US,
             "hour": HOUR_US, "day": DAY_US}[unit]
    return int(float(number) * scale)


def floor_micros(col: Column | str, width_us: int) -> Column:
    """Epoch microseconds of the start of the UTC bucket containing ``col``."""
    us = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    return us - F.pmod(us, F.lit(width_us).cast("long"))


def bucket_start(col: Column | str, width: str | int | dt.timedelta, tz: str = "UTC") -> Column:
    """Start of the aligned bucket of the given width (minute, 15 minutes, hour, day) on the clock of ``tz``."""
    width_us = width_micros(width)
    if tz == "UTC":
        return F.timestamp_micros(floor_micros(col, width_us))
    local = F.from_utc_timestamp(col, tz)
    if width_us < DAY_US:
        return F.timestamp_micros(F.unix_micros(F.col(col) if isinstance(col, str) else col)
                                  - F.pmod(F.unix_micros(local), F.lit(width_us).cast("long")))
    return F.to_utc_timestamp(F.timestamp_micros(floor_micros(local, width_us)), tz)


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date((floor_micros(col, DAY_US) / F.lit(DAY_US)).cast("int"))



def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS))


def period_bounds(period: str, as_of: str | dt.datetime, tz: str = "UTC") -> tuple[dt.datetime, dt.datetime, str] | None:
    """Half-open bounds, in UTC, and bucket width of a named period of the calendar of ``tz``.

    ``today`` has hourly buckets; ``this_week`` / ``last_week`` (weeks start on
    Monday), ``this_month`` / ``last_month`` daily ones. Unknown names give None.
    """
    now = parse_instant(as_of).astimezone(ZoneInfo(tz))
    day = now.replace(hour=0, minute=0, second=0, microsecond=0)
    week = day - dt.timedelta(days=day.weekday())
    month = day.replace(day=1)
    next_month = (month + dt.timedelta(days=32)).replace(day=1)
    prev_month = (month - dt.timedelta(days=1)).replace(day=1)
    table = {
        "today": (day, day + dt.timedelta(days=1), "1 hour"),
        "this_week": (week, week + dt.timedelta(days=7), "1 day"),
        "last_week": (week - dt.timedelta(days=7), week, "1 day"),
        "this_month": (month, next_month, "1 day"),
        "last_month": (prev_month, month, "1 day"),
    }
    if period not in table:
        return None
    start, end, width = table[period]
    return start.astimezone(UTC), end.astimezone(UTC), width


PERIODS = ("today", "this_week", "this_month", "last_week", "last_month")


def to_date_start(now: dt.datetime, unit: str) -> dt.datetime:
    """UTC start of the year, month, week (Monday) or day containing ``now``."""
    now = now.astimezone(UTC)
    day = now.replace(hour=0, minute=0, second=0, microsecond=0)
    if unit == "day":
        return day
    if unit == "week":
        return day - dt.timedelta(days=day.weekday())
    if unit == "month":
        return day.replace(day=1)
    if unit == "year":
        return day.replace(month=1, day=1)
    raise ValueError(f"unknown period unit {unit!r}")


def minute_ticks(start: str | dt.datetime, end: str | dt.datetime) -> Column:
    """Array column of every whole UTC minute from start to end inclusive; none if no whole minute lies between."""
    first, last = whole_minutes(start, end)
    if first > last:
        return F.array().cast("array<timestamp>")
    return F.transform(F.sequence(F.lit(first), F.lit(last), F.lit(MINUTE_US)), F.timestamp_micros)


def whole_minutes(start: str | dt.datetime, end: str | dt.datetime) -> tuple[int, int]:
    """The first and the last whole minute of a closed range, in epoch microseconds."""
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    first, last = ((parse_instant(x) - epoch) // dt.timedelta(microseconds=1) for x in (start, end))
    return -(-first // MINUTE_US) * MINUTE_US, last // MINUTE_US * MINUTE_US
