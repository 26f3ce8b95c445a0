"""Helpers for UTC dates, date keys and ISO 8601 parsing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    lit,
    month,
    pmod,
    try_make_timestamp_ntz,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
    year,
)

EPOCH_DAY = date(1970, 1, 1)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
MINUTE_US = 1000 * MINUTE_MS
HOUR_US = 1000 * HOUR_MS

_HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIME_PATTERN = rf"\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ]{_HOUR_MINUTE_PATTERN}(:[0-5][0-9](\.[0-9]+)?)?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"
# Used to pad a timestamp string without a time zone when it ends before the seconds field.
_TIMESTAMP_TEMPLATE = "0000-00-00T00:00:00"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def ms_of_day(timestamp: Column | str) -> Column:
    """Return the whole milliseconds elapsed since midnight UTC."""
    return pmod(unix_millis(timestamp), lit(DAY_MS))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, unaffected by daylight saving in the session time zone."""
    return unix_micros(end) - unix_micros(start)


def date_key(day: Column | str) -> Column:
    """Convert a date to the date dimension's yyyyMMdd integer key."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def date_from_key(key: Column) -> Column:
    """Convert a yyyyMMdd key to a date, or null if the date is invalid."""
    return try_make_timestamp_ntz(
        floor(key / 10_000), floor(key / 100) % 100, key % 100, lit(0), lit(0), lit(0)
    ).cast("date")


def parse_run_date(text: str) -> date:
    """Parse an ISO 8601 date or datetime to a UTC date. Naive values are treated as UTC; invalid input raises."""
    parsed = datetime.fromisoformat(text)
    return (parsed.astimezone(UTC) if parsed.tzinfo else parsed).date()


def key_of(day: date) -> int:
    """Convert a Python date to its yyyyMMdd key."""
    return day.year * 10_000 + day.month * 100 + day.day


def date_literal(day: date) -> Column:
    """Build a date literal. Unlike ``lit``, this supports the extreme years reported by faulty clocks."""
    return expr(f"DATE '{day}'")


def utc_midnight(day: date) -> Column:
    """Return the timestamp at the start of a UTC day."""
    return expr(f"TIMESTAMP '{day} 00:00:00Z'")


def within_days(ts_col: str, start: date, end: date) -> Column:
    """Check whether a timestamp is in an inclusive UTC date range. Supports Parquet predicate pushdown."""
    return expr(
        f"{ts_col} BETWEEN TIMESTAMP '{start} 00:00:00Z' AND TIMESTAMP '{end} 23:59:59.999999Z'"
    )


def on_days(ts_col: str, days: Sequence[date]) -> Column:
    """Check whether a timestamp falls on any of the given UTC dates."""
    epoch_days = ", ".join(str((day - EPOCH_DAY).days) for day in days)
    return within_days(ts_col, min(days), max(days)) & expr(
        f"floor(unix_seconds({ts_col}) / 86400) IN ({epoch_days})"
    )


def parse_iso_time(text: str) -> Column:
    """Parse ``yyyy-MM-dd[(T| )HH:mm[:ss[.fraction]][Z|(+|-)HH:mm]]`` as a timestamp; null for any other format.

    Values without a time zone are treated as UTC, and fractions are truncated to microseconds. A plain cast is
    too lenient: it accepts padded strings, a bare year or a time without a date.
    """
    has_offset = f"length({text}) > 16 AND substr({text}, -6, 1) IN ('+', '-')"
    local_time = (
        f"if({has_offset}, left({text}, length({text}) - 6), replace({text}, 'Z'))"
    )
    as_utc = f"try_cast({local_time} || substr('{_TIMESTAMP_TEMPLATE}', length({local_time}) + 1) || 'Z' AS TIMESTAMP_LTZ)"
    offset_minutes = f"if({has_offset}, bigint(try_cast(right({text}, 6) AS INTERVAL HOUR TO MINUTE)), 0)"
    timestamp_sql = (
        f"timestamp_micros(unix_micros({as_utc}) - {offset_minutes} * {MINUTE_US})"
    )
    return when(col(text).rlike(_ISO_TIME_PATTERN), expr(timestamp_sql))
