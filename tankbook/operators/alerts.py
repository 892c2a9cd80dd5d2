"""Build stock alerts and track staff follow-ups."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    when,
)

from tankbook import schemas
from tankbook.functions.amounts import ratio
from tankbook.functions.calendar import date_literal, seconds_between
from tankbook.functions.stock import alert_severity, alert_channels, response_hours
from tankbook.schemas import DAILY_KEY

# The nightly run raises each day's alerts at this hour on the following day.
NIGHTLY_RUN_HOUR = 2

_HOUR_SECONDS = 3600


def build_alerts(ledger: DataFrame) -> DataFrame:
    """Build one alert per day of low or negative stock. ``ledger`` must include ``capacity``."""
    return (
        ledger.withColumn("severity", alert_severity(col("closing"), col("capacity")))
        .filter(isnotnull("severity"))
        .withColumn("response_hours", response_hours(col("severity")))
        .select(*schemas.ALERTS.names)
    )


def build_new_notifications(alerts: DataFrame, outbox: DataFrame) -> DataFrame:
    """Build one notification per alert and ``channel``, unless already queued at that severity."""
    notifications = alerts.withColumn(
        "channel", explode(alert_channels(col("severity")))
    )
    return notifications.join(outbox, [*DAILY_KEY, "severity", "channel"], "left_anti")


def with_response_status(alerts: DataFrame, followups: DataFrame) -> DataFrame:
    """Add ``has_note`` and the earliest ``attended_at`` (null if unattended) to each alert."""
    responses = followups.groupBy(*DAILY_KEY).agg(
        F.min("attended_at").alias("attended_at"), lit(True).alias("has_note")
    )
    return alerts.join(responses, DAILY_KEY, "left").fillna({"has_note": False})


def get_pending_alerts(
    alerts: DataFrame, followups: DataFrame, today: date
) -> DataFrame:
    """Return unattended alerts with their age in days. A note alone does not resolve an alert."""
    return (
        with_response_status(alerts, followups)
        .filter(isnull("attended_at"))
        .select(
            *DAILY_KEY, "severity", "closing", "fill_pct", "response_hours", "has_note"
        )
        .withColumn("age_days", datediff(date_literal(today), "business_date"))
    )


def compute_response_compliance(alerts: DataFrame, followups: DataFrame) -> DataFrame:
    """Compute total, attended and on-time alert counts and mean delay per station and severity."""
    next_midnight = date_add("business_date", 1).cast("timestamp_ntz")
    raised_at = next_midnight + make_dt_interval(hours=lit(NIGHTLY_RUN_HOUR))
    elapsed = seconds_between(raised_at, col("attended_at"))
    delay = col("delay_seconds")
    return (
        with_response_status(alerts, followups)
        .withColumn("delay_seconds", when(elapsed < 0, 0).otherwise(elapsed))
        .groupBy("station_id", "severity")
        .agg(
            count("*").alias("alert_count"),
            count(delay).alias("attended_count"),
            count_if(delay <= col("response_hours") * _HOUR_SECONDS).alias(
                "on_time_count"
            ),
            ratio(F.sum(delay), count(delay) * _HOUR_SECONDS).alias("mean_delay_hours"),
        )
    )
