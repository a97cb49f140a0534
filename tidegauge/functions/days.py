"""Local date and time helpers that do not depend on the session time zone."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    from_utc_timestamp,
    lag,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from tidegauge.settings import TIME_ZONE

MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def local_day(timestamp: Column | str, time_zone: str = TIME_ZONE) -> Column:
    """Return the calendar date of ``timestamp`` in ``time_zone``."""
    local_seconds = unix_seconds(from_utc_timestamp(timestamp, time_zone))
    return date_from_unix_date(floor(local_seconds / _SECONDS_PER_DAY).cast("int"))


def local_instant(
    day: Column | str, local_time: time, time_zone: str = TIME_ZONE
) -> Column:
    """Return the UTC timestamp for ``local_time`` on ``day`` in ``time_zone``."""
    seconds_into_day = (
        local_time.hour * 3600 + local_time.minute * 60 + local_time.second
    )
    local_seconds = unix_date(day).cast("bigint") * _SECONDS_PER_DAY + seconds_into_day
    return to_utc_timestamp(timestamp_seconds(local_seconds), time_zone)


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null if invalid. A plain cast would also accept 2025-03."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def preceding_days_window(keys: Sequence[str], days: int) -> WindowSpec:
    """Return a window partitioned by ``keys`` over the ``days`` calendar days before each row's ``day``.

    Daily series have no rows for days without activity, so this uses a range frame rather than a row frame.
    """
    return _daily_window(keys).rangeBetween(-days, -1)


def previous_day_values(
    columns: Sequence[str], keys: Sequence[str]
) -> dict[str, Column]:
    """Return each column's value on the previous calendar day, or null if that day is missing.

    Expects at most one row per ``keys`` and day.
    """
    window = _daily_window(keys)
    has_previous_day = lag("day").over(window) == date_sub("day", 1)
    return {name: when(has_previous_day, lag(name).over(window)) for name in columns}


def local_midnight(day: date, time_zone: str = TIME_ZONE) -> datetime:
    """Return the start of ``day`` in ``time_zone`` as a timezone-aware datetime."""
    return datetime.combine(day, time.min, ZoneInfo(time_zone))


def yesterday(time_zone: str = TIME_ZONE) -> date:
    """Return the latest complete day in ``time_zone``."""
    return datetime.now(ZoneInfo(time_zone)).date() - timedelta(days=1)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def _daily_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(unix_date("day"))
