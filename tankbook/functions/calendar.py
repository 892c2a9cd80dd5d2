"""Date, time and work shift expressions, all independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, substring, trunc, weekday, when

from tankbook import labels

# The hour at which each shift begins.
MORNING_START_HOUR = 6
AFTERNOON_START_HOUR = 14
NIGHT_START_HOUR = 22


def date_literal(day: date) -> Column:
    return expr(f"DATE '{day.isoformat()}'")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def week_start(day: Column | str = "business_date") -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def month_start(day: Column | str = "business_date") -> Column:
    return trunc(day, "month")


def iso_weekday(day: Column | str = "business_date") -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def time_of_day(timestamp: Column) -> Column:
    """Format as ``HH:mm:ss``. Avoids ``date_format``, which shifts times that fall in a DST gap."""
    return substring(timestamp.cast("string"), 12, 8)


def classify_shift(timestamp: Column) -> Column:
    hour = F.hour(timestamp)
    return (
        when(hour.between(MORNING_START_HOUR, AFTERNOON_START_HOUR - 1), labels.MORNING)
        .when(
            hour.between(AFTERNOON_START_HOUR, NIGHT_START_HOUR - 1), labels.AFTERNOON
        )
        .otherwise(labels.NIGHT)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two wall-clock timestamps."""
    return (end - start).cast("decimal(18,6)")
