"""Timezone-naive timestamp parsing and date arithmetic for lookback windows."""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.columns import explode_records

# ``yyyy-MM-dd`` with optional `` HH:mm:ss`` and optional surrounding spaces. Year zero is invalid.
TIME_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)? *\z"

# The calendar units that check-ins are profiled by.
TIME_UNITS = {"year": F.year, "month": F.month, "day": F.dayofmonth, "hour": F.hour}


def parse_time(text: Column) -> Column:
    """Parse ``text`` as ``timestamp_ntz``, returning null for an invalid date or timestamp.

    Date-only values parse as midnight. The result has no time zone, so DST never shifts the hour.
    """
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def is_invalid_time(text: Column) -> Column:
    """Return whether ``text`` is non-null but cannot be parsed as a timestamp."""
    return text.isNotNull() & parse_time(text).isNull()


def is_on_or_after(text: Column, start: date) -> Column:
    """Return whether ``text`` is a valid timestamp on or after ``start``.

    Valid timestamps sort lexicographically, apart from leading spaces. The string comparison comes
    first because it lets Parquet skip old row groups and avoids parsing most rows.
    """
    start_iso = start.isoformat()
    pushdown_filter = (text >= start_iso) | text.startswith(" ")
    return pushdown_filter & (F.ltrim(text) >= start_iso) & parse_time(text).isNotNull()


def month_label(timestamp: Column) -> Column:
    """Format a timezone-naive timestamp as ``yyyy-MM``."""
    return F.substring(timestamp.cast("string"), 1, 7)


def explode_time_parts(timestamp: Column) -> Column:
    """Explode ``timestamp`` into one ``(unit, value)`` row per calendar unit."""
    return explode_records(
        {"unit": unit, "value": extract(timestamp).cast("long")}
        for unit, extract in TIME_UNITS.items()
    )


def month_end(day: date, months_back: int = 0) -> date:
    """Return the last day of the month ``months_back`` months before ``day``."""
    year, month_index = divmod(day.year * 12 + day.month - 1 - months_back, 12)
    return date(year, month_index + 1, calendar.monthrange(year, month_index + 1)[1])


def get_lookback_start(as_of: date, months: int) -> date:
    """Return the earliest date that is fewer than ``months`` full months before ``as_of``.

    A full month has elapsed on the same day of the next month, clamped to that month's last day:
    on 28 February, all dates from 28 to 31 January are one month old.
    """
    cutoff = month_end(as_of, months)
    if as_of != month_end(as_of):
        cutoff = cutoff.replace(day=min(as_of.day, cutoff.day))
    return cutoff + timedelta(days=1)
