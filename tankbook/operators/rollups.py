"""Rollups of daily sales, weekly purchases and stock movements. Facts are not deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, date_add

from tankbook import labels
from tankbook.frames import union_by_name
from tankbook.functions.amounts import (
    cast_to_total_type,
    fact_total,
    rounded_ratio,
    total,
)
from tankbook.functions.calendar import week_start
from tankbook.period import Period
from tankbook.schemas import STATION_PRODUCT_KEY, DAILY_KEY

# Maps each shift to its litres column.
SHIFT_COLUMNS = {
    labels.MORNING: "litres_morning",
    labels.AFTERNOON: "litres_afternoon",
    labels.NIGHT: "litres_night",
}


def get_activity_period(sales: DataFrame, purchases: DataFrame) -> Period:
    """Return the period from the earliest to the latest fact, scanning only the date column."""
    return Period.spanning(
        sales.select("business_date").union(purchases.select("business_date"))
    )


def litres_by_shift() -> list[Column]:
    """Return aggregate expressions for litres per shift. Night shifts are split at midnight."""
    return [
        fact_total("litres", where=f"shift = '{shift}'").alias(name)
        for shift, name in SHIFT_COLUMNS.items()
    ]


def daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate sales per pair and day. ``price_sum`` allows incremental updates to the mean."""
    daily_totals = sales.groupBy(*DAILY_KEY).agg(
        *_measure_aggregates("amount", "unit_price"), *litres_by_shift()
    )
    return daily_totals.withColumn(
        "avg_price", unweighted_mean_price(col("price_sum"), col("line_count"))
    )


def weekly_purchases(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases per pair and Monday-to-Sunday week."""
    grouped = purchases.groupBy(*STATION_PRODUCT_KEY, week_start().alias("week_start"))
    return grouped.agg(*_measure_aggregates("cost", "unit_cost")).withColumns(
        {
            "week_end": date_add("week_start", 6),
            "avg_cost": unweighted_mean_price(col("price_sum"), col("line_count")),
        }
    )


def aggregate_daily_litres(sales: DataFrame) -> DataFrame:
    """Sum litres sold per pair and day. Days without sales are omitted, not zero-filled."""
    return sales.groupBy(*DAILY_KEY).agg(fact_total("litres").alias("litres"))


def union_movements(
    sales: DataFrame, purchases: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union sales (``sold``, ``earned``) and purchases (``bought``, ``spent``) into one table."""
    outgoing = sales.selectExpr(
        *DAILY_KEY, *extra_cols, "litres AS sold", "total AS earned"
    )
    incoming = purchases.selectExpr(
        *DAILY_KEY, *extra_cols, "litres AS bought", "total AS spent"
    )
    return outgoing.unionByName(incoming, allowMissingColumns=True)


def sum_by_day(movements: DataFrame, *extra_measures: str) -> DataFrame:
    """Sum ``bought``, ``sold`` and any ``extra_measures`` per pair and day."""
    sums = [
        fact_total(name).alias(name) for name in ("bought", "sold", *extra_measures)
    ]
    return movements.groupBy(*DAILY_KEY).agg(*sums)


def aggregate_daily_movements(
    sales: DataFrame, purchases: DataFrame, *extra_measures: str
) -> DataFrame:
    """Sum litres ``bought`` and ``sold`` for each pair and day that has facts."""
    return sum_by_day(union_movements(sales, purchases), *extra_measures)


def merge_daily_movements(*daily_totals: DataFrame) -> DataFrame:
    """Union and re-aggregate daily movement tables, each with ``bought``, ``sold`` or both."""
    grouped = union_by_name(*daily_totals).groupBy(*DAILY_KEY)
    return grouped.agg(total("bought").alias("bought"), total("sold").alias("sold"))


def net_litres() -> Column:
    """Return an aggregate expression for litres bought minus litres sold."""
    return cast_to_total_type(fact_total("bought") - fact_total("sold"))


def unweighted_mean_price(price_sum: Column, line_count: Column) -> Column:
    """Return the mean line price, not weighted by litres, rounded to 4 decimal places."""
    return rounded_ratio(price_sum, line_count, 4)


def _measure_aggregates(amount_alias: str, price_col: str) -> list[Column]:
    return [
        fact_total("litres").alias("litres"),
        fact_total("total").alias(amount_alias),
        fact_total(price_col).alias("price_sum"),
        count("*").alias("line_count"),
    ]
