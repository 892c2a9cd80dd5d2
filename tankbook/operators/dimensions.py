"""Build the supplier, customer and date dimensions from the fact tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    explode,
    greatest,
    isnotnull,
    month,
    sequence,
    struct,
    when,
    year,
)

from tankbook.functions.amounts import fact_total, total
from tankbook.functions.calendar import date_literal, iso_weekday, week_start
from tankbook.functions.invoice_fields import is_identified
from tankbook.operators.forecast import HORIZON_DAYS

# Minimum invoice count for a customer to be considered frequent.
FREQUENT_CUSTOMER_THRESHOLD = 12


def suppliers(purchases: DataFrame) -> DataFrame:
    """Return one row per supplier tax id (matched exactly), with its latest name and totals."""
    distinct_cols = {"invoice_count": "uuid", "station_count": "station_id"}
    return _aggregate_counterparties(
        purchases, "supplier", "received_at", "cost", distinct_cols
    )


def customers(
    sales: DataFrame, frequent_threshold: int = FREQUENT_CUSTOMER_THRESHOLD
) -> DataFrame:
    """Return one row per customer tax id, including the generic id for walk-in sales."""
    customer_totals = _aggregate_counterparties(
        sales, "customer", "issued_at", "amount", {"invoice_count": "uuid"}
    )
    return customer_totals.withColumn(
        "is_frequent", col("invoice_count") >= frequent_threshold
    )


def build_calendar(facts: DataFrame, min_end_date: date) -> DataFrame:
    """Build the date dimension, which is empty if there are no facts.

    Dates run from the first fact through the forecast horizon or ``min_end_date``, if later.
    """
    end_date = greatest(
        date_add(F.max("business_date"), HORIZON_DAYS), date_literal(min_end_date)
    )
    days = facts.agg(sequence(F.min("business_date"), end_date).alias("days"))
    day = col("calendar_date")
    return days.select(explode("days").alias("calendar_date")).select(
        day,
        year(day).alias("calendar_year"),
        month(day).alias("calendar_month"),
        week_start(day).alias("week_start"),
        iso_weekday(day).alias("weekday"),
    )


def _aggregate_counterparties(
    facts: DataFrame,
    role: str,
    time_col: str,
    amount_col: str,
    distinct_cols: dict[str, str],
) -> DataFrame:
    """Aggregate totals and distinct counts separately, so only ids are shuffled per invoice."""
    tax_id_col = f"{role}_tax_id"
    name_col = f"{role}_name"
    identified_facts = facts.filter(is_identified(tax_id_col))
    # Group by name first to keep strings out of the aggregates and avoid sorting the facts.
    totals_by_name = identified_facts.groupBy(tax_id_col, name_col).agg(
        F.max(time_col).alias("last_used"),
        F.min("business_date").alias("first_date"),
        F.max("business_date").alias("last_date"),
        fact_total("litres").alias("litres"),
        fact_total("total").alias(amount_col),
    )
    totals = totals_by_name.groupBy(tax_id_col).agg(
        F.max(when(isnotnull(name_col), struct("last_used", name_col)))[name_col].alias(
            name_col
        ),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        total("litres").alias("litres"),
        total(amount_col).alias(amount_col),
    )
    counts = identified_facts.groupBy(tax_id_col).agg(
        *[
            count_distinct(column).alias(alias)
            for alias, column in distinct_cols.items()
        ]
    )
    return totals.join(counts, tax_id_col)
