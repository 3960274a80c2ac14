"""Timezone-naive date and timestamp expressions, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewlens.functions.expressions import is_non_empty

# Sentinel values stored for missing and unparseable dates.
MISSING_DATE = "9999-12-31 00:00:00"
UNREADABLE_DATE = "9999-12-31 23:59:59"

_LEADING_WALL_TIME = r"^(?!0000)\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d|\z)"


def to_timestamp_ntz_literal(value: date | str) -> Column:
    """Convert a date, datetime or ISO string to a ``timestamp_ntz`` literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def normalize_timestamp(raw: Column) -> Column:
    """Parse ISO-8601 as local time, dropping fractional seconds and ignoring the UTC offset."""
    parsed = F.regexp_extract(raw, _LEADING_WALL_TIME, 0).try_cast("timestamp_ntz")
    timestamp = F.coalesce(parsed, to_timestamp_ntz_literal(UNREADABLE_DATE))
    return F.when(is_non_empty(raw), timestamp).otherwise(
        to_timestamp_ntz_literal(MISSING_DATE)
    )


def null_if_sentinel_date(timestamp: Column) -> Column:
    """Replace timestamps in the sentinel year 9999 with null."""
    return F.when(F.year(timestamp) != 9999, timestamp)


def month_key(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def hour_start(value: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.concat(F.substring(value.cast("string"), 1, 13), F.lit(":00")).cast(
        "timestamp_ntz"
    )


def elapsed_days(start: Column, end_date: Column) -> Column:
    """Return floored days from ``start`` to 00:00 on ``end_date``; negative for a later start."""
    start_date = start.cast("date")
    has_partial_day = start > start_date.cast("timestamp_ntz")
    return (F.datediff(end_date, start_date) - has_partial_day.cast("int")).cast(
        "bigint"
    )
