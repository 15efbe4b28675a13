"""Time helpers.  All reports are defined in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def utc(text: str | dt.datetime | dt.date) -> dt.datetime:
    """Parse 'YYYY-MM-DD[ HH:MM:SS]' (or a date/datetime) as an aware UTC datetime."""
    if isinstance(text, dt.datetime):
        return text if text.tzinfo else text.replace(tzinfo=UTC)
    if isinstance(text, dt.date):
        return dt.datetime(text.year, text.month, text.day, tzinfo=UTC)
    value = dt.datetime.fromisoformat(text.strip())
    return value if value.tzinfo else value.replace(tzinfo=UTC)


def end_of_day(day: str | dt.date) -> dt.datetime:
    """A date-only range end means the last whole second of that day."""
    start = utc(day)
    return start.replace(hour=23, minute=59, second=59, microsecond=0)


def preset_range(preset: str, as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Dashboard date presets: today, yesterday, 7d, 30d, 90d (default 30d)."""
    as_of = utc(as_of)
    midnight = as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    if preset == "today":
        return midnight, as_of
    if preset == "yesterday":
        day = midnight - dt.timedelta(days=1)
        return day, end_of_day(day.date())
    days = {"7d": 7, "30d": 30, "90d": 90}.get(preset, 30)
    return as_of - dt.timedelta(days=days), as_of


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal that does not depend on the Python process time zone."""
    return F.lit(utc(value))


def whole_seconds(col: str | Column) -> Column:
    """Seconds since the epoch, cutting off the fraction (as a long)."""
    return F.unix_seconds(F.col(col) if isinstance(col, str) else col)


def week_start_sunday(col: str | Column) -> Column:
    """The Sunday that starts the week of a timestamp's UTC date."""
    c = F.to_date(F.col(col) if isinstance(col, str) else col)
    return F.date_sub(c, F.dayofweek(c) - 1)


def month_number(col: str | Column) -> Column:
    """year * 100 + month of a timestamp or date (the event_month key)."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 100 + F.month(c)).cast("int")


def bucket_start(col: str | Column, interval: str) -> Column:
    """Start of the hour/day/week(Monday)/month bucket; unknown intervals mean day."""
    unit = interval if interval in ("hour", "day", "week", "month") else "day"
    return F.date_trunc(unit, F.col(col) if isinstance(col, str) else col)
