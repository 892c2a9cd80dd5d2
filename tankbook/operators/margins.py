"""Margin analysis: compare selling prices with purchase costs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, month, sequence, year

from tankbook.functions.amounts import fact_total, mean_price, percent, ratio
from tankbook.functions.calendar import week_start
from tankbook.operators.asof import asof_join
from tankbook.partitioning import join_lookup
from tankbook.schemas import STATION_PRODUCT_KEY, WEEKLY_KEY, PRICE

_SALE_DETAIL_COLUMNS = [
    "uuid",
    "line_no",
    *STATION_PRODUCT_KEY,
    "issued_at",
    "litres",
    "unit_price",
]


def compute_margin_per_fuel(
    movements: DataFrame, add_up: Callable[[str], Column] = fact_total
) -> DataFrame:
    """Compute each sold fuel's margin: revenue minus litres sold times weighted average unit cost.

    Pass ``total`` as ``add_up`` if ``movements`` is pre-aggregated.
    """
    litres_sold = col("litres_sold")
    revenue = col("revenue")
    margin = col("margin")
    return (
        movements.groupBy("product_id")
        .agg(
            add_up("sold").alias("litres_sold"),
            add_up("earned").alias("revenue"),
            ratio(add_up("spent"), add_up("bought")).alias("unit_cost"),
        )
        .filter(litres_sold > 0)
        .withColumn("margin", revenue - litres_sold * col("unit_cost"))
        .withColumns(
            {
                "margin_pct": percent(margin, revenue),
                "margin_per_litre": ratio(margin, litres_sold),
            }
        )
    )


def compute_weekly_spread(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute mean price, mean cost and spread per pair and week with both sales and purchases."""

    def aggregate_weekly(
        facts: DataFrame, price_col: str, mean_alias: str, litres_alias: str
    ) -> DataFrame:
        grouped = facts.groupBy(*STATION_PRODUCT_KEY, week_start().alias("week_start"))
        return grouped.agg(
            mean_price(price_col).alias(mean_alias),
            fact_total("litres").alias(litres_alias),
        )

    spread = (col("avg_price") - col("avg_cost")).cast(PRICE).alias("spread")
    return (
        aggregate_weekly(sales, "unit_price", "avg_price", "litres_sold")
        .join(
            aggregate_weekly(purchases, "unit_cost", "avg_cost", "litres_bought"),
            WEEKLY_KEY,
        )
        .select(
            *WEEKLY_KEY, "avg_price", "avg_cost", spread, "litres_sold", "litres_bought"
        )
    )


def compute_cost_upper_bounds(purchases: DataFrame) -> DataFrame:
    """Compute an upper bound on the unit costs in effect for each pair and month."""
    # A month's costs remain in effect into the next month that has deliveries.
    next_month = lead("month").over(
        Window.partitionBy(*STATION_PRODUCT_KEY).orderBy("month")
    )
    return (
        purchases.groupBy(*STATION_PRODUCT_KEY, _month_number("received_at"))
        .agg(F.max("unit_cost").alias("ceiling"))
        .withColumn("until", coalesce(next_month, "month"))
        .withColumn("month", explode(sequence("month", "until")))
        .groupBy(*STATION_PRODUCT_KEY, "month")
        .agg(F.max("ceiling").alias("ceiling"))
    )


def filter_below_cost_candidates(sales: DataFrame, cost_bounds: DataFrame) -> DataFrame:
    """Keep sales priced below their month's cost upper bound, or in a month without one.

    Only these few sales can be below cost. If ``cost_bounds`` is read from a materialized table,
    Spark knows its size and can filter the sales in the scan stage, without a shuffle.
    """
    sales_with_month = sales.select(*_SALE_DETAIL_COLUMNS, _month_number("issued_at"))
    return (
        join_lookup(
            sales_with_month, cost_bounds, [*STATION_PRODUCT_KEY, "month"], "left"
        )
        .filter("ceiling IS NULL OR unit_price < ceiling")
        .select(*_SALE_DETAIL_COLUMNS)
    )


def find_sales_below_cost(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Find sales priced below their pair's latest delivery cost at sale time, with the ``loss``."""
    costs = purchases.select(*STATION_PRODUCT_KEY, "received_at", "unit_cost")
    loss = (col("unit_cost") - col("unit_price")) * col("litres")
    return (
        asof_join(
            sales.select(*_SALE_DETAIL_COLUMNS),
            costs,
            STATION_PRODUCT_KEY,
            "issued_at",
            "received_at",
        )
        .filter("unit_price < unit_cost")
        .withColumn("loss", loss.cast("decimal(18,2)"))
    )


def _month_number(timestamp_col: str) -> Column:
    return (year(timestamp_col) * 12 + month(timestamp_col)).alias("month")
