"""Classify a stock balance relative to the station's tank capacity.

Each fuel is compared with its station's total capacity, using exact values rather than the rounded
fill percentage. Without a positive capacity, only negative balances are flagged.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, expr, lit, when

from tankbook import labels
from tankbook.functions.amounts import rounded_ratio

# Alert thresholds, as a percentage of capacity.
CRITICAL_BELOW_PCT = 10
WARNING_BELOW_PCT = 15
INFORMATION_UP_TO_PCT = 20

# Required response time in hours for each alert severity.
RESPONSE_HOURS = {
    labels.ALERT_NEGATIVE: 0,
    labels.ALERT_CRITICAL: 4,
    labels.ALERT_WARNING: 24,
    labels.ALERT_INFORMATION: 48,
}

# Notification channels for each alert severity.
CHANNELS = {
    labels.ALERT_NEGATIVE: [labels.URGENT_CALL],
    labels.ALERT_CRITICAL: [labels.EMAIL, labels.SMS],
    labels.ALERT_WARNING: [labels.EMAIL],
    labels.ALERT_INFORMATION: [labels.SYSTEM_LOG],
}


def litres_at_fill_pct(pct: int, capacity: Column) -> Column:
    """Return ``pct`` percent of capacity in litres, or null unless capacity is positive."""
    return when(capacity > 0, capacity * expr(f"{pct} * 0.01"))


def fill_pct(litres: Column, capacity: Column) -> Column:
    # Guard only the denominator: inside a branch, Spark would recompute the quotient for each use.
    return rounded_ratio(litres * 100, when(capacity > 0, capacity), 2)


def stock_status(litres: Column, capacity: Column) -> Column:
    return (
        when(litres < 0, labels.STOCK_NEGATIVE)
        .when(
            litres < litres_at_fill_pct(CRITICAL_BELOW_PCT, capacity), labels.STOCK_LOW
        )
        .otherwise(labels.STOCK_NORMAL)
    )


def stock_level_columns(litres_col: str) -> dict[str, Column]:
    """Return the ``fill_pct`` and ``status`` columns. Requires a ``capacity`` column."""
    litres = col(litres_col)
    capacity = col("capacity")
    return {
        "fill_pct": fill_pct(litres, capacity),
        "status": stock_status(litres, capacity),
    }


def alert_severity(litres: Column, capacity: Column) -> Column:
    """Return the alert severity for a balance, or null if no alert applies."""
    return (
        when(litres < 0, labels.ALERT_NEGATIVE)
        .when(
            litres < litres_at_fill_pct(CRITICAL_BELOW_PCT, capacity),
            labels.ALERT_CRITICAL,
        )
        .when(
            litres < litres_at_fill_pct(WARNING_BELOW_PCT, capacity),
            labels.ALERT_WARNING,
        )
        .when(
            litres <= litres_at_fill_pct(INFORMATION_UP_TO_PCT, capacity),
            labels.ALERT_INFORMATION,
        )
    )


def response_hours(severity: Column) -> Column:
    return _build_severity_map(RESPONSE_HOURS)[severity]


def alert_channels(severity: Column) -> Column:
    return _build_severity_map(CHANNELS)[severity]


def _build_severity_map(mapping: dict[str, object]) -> Column:
    return create_map(*[lit(item) for entry in mapping.items() for item in entry])
