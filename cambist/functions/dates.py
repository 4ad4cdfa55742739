"""Date and load label helpers, all independent of the session time zone."""

import re
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    explode,
    floor,
    lit,
    replace,
    sequence,
    trunc,
    unix_seconds,
    weekday,
    when,
)

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def get_previous_day(run_date: date | None = None) -> date:
    """Return the day before ``run_date``, which defaults to the current UTC date at call time."""
    return (run_date or datetime.now(timezone.utc).date()) - timedelta(days=1)


def format_load_label(day: date) -> str:
    """Format a date as a yyyyMMdd load label."""
    return day.isoformat().replace("-", "")


def checked_label(label: str) -> str:
    """Validate that a label is eight digits, since labels are used as directory names."""
    if not re.fullmatch(r"[0-9]{8}", label):
        raise ValueError(f"A load label is a day written yyyyMMdd, not {label!r}.")
    return label


def format_load_label_column(day: Column) -> Column:
    """Format a date column as yyyyMMdd load labels."""
    return replace(day.cast("string"), lit("-"))


def month_part(day: Column) -> Column:
    """Return the monthly partition value for a date: the first day of its month, or ``undated`` if null."""
    return coalesce(trunc(day, "month").cast("string"), lit("undated"))


def day_part(day: Column) -> Column:
    """Return the daily partition value for a date: the date as a string, or ``undated`` if null."""
    return coalesce(day.cast("string"), lit("undated"))


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for malformed or invalid dates."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def is_weekday(day: Column) -> Column:
    """Check whether a date falls on Monday through Friday."""
    return weekday(day) < 5


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    return explode(sequence(start_date, end_date))
