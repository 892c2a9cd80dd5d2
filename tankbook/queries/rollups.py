"""Queries that fully build or incrementally refresh the rollup and fact tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tankbook.functions.amounts import cast_to_total_type
from tankbook.operators import rollups
from tankbook.period import Period
from tankbook.plans.ingest import append_delivery
from tankbook.plans.rollups import refresh_daily_sales, refresh_weekly_purchases
from tankbook.queries.defaults import QUARTER_CLOSE, REDELIVERED_SINCE, ROLLUP_REFRESH
from tankbook.schemas import DAILY_KEY
from tankbook.sources.books import SourceTablesOrPath, open_source_tables
from tankbook.sources.tables import KeyedTable
from tankbook.sources.warehouse import Warehouse


def daily_sales_rollup(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Write and return sales aggregated by station, product and day, with litres per shift."""
    warehouse = Warehouse.temporary(spark)
    refresh_daily_sales(warehouse, open_source_tables(spark, data).sales)
    return warehouse.daily_sales.read().drop("price_sum")


def weekly_purchases_rollup(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Write and return purchases aggregated by station, product and week."""
    warehouse = Warehouse.temporary(spark)
    refresh_weekly_purchases(warehouse, open_source_tables(spark, data).purchases)
    return warehouse.weekly_purchases.read().drop("price_sum")


def daily_sales_range_refresh(
    spark: SparkSession,
    data: SourceTablesOrPath,
    built_at: datetime = QUARTER_CLOSE,
    period: Period = ROLLUP_REFRESH,
) -> DataFrame:
    """Build daily sales as of ``built_at``, then refresh only ``period``."""
    sources = open_source_tables(spark, data)
    warehouse = Warehouse.temporary(spark)
    refresh_daily_sales(warehouse, sources.loaded_before(built_at).sales)
    refresh_daily_sales(warehouse, sources.sales, period)
    return _read_with_actions(warehouse.daily_sales)


def weekly_purchases_range_refresh(
    spark: SparkSession,
    data: SourceTablesOrPath,
    built_at: datetime = QUARTER_CLOSE,
    period: Period = ROLLUP_REFRESH,
) -> DataFrame:
    """Build weekly purchases as of ``built_at``, then refresh the weeks overlapping ``period``."""
    sources = open_source_tables(spark, data)
    warehouse = Warehouse.temporary(spark)
    refresh_weekly_purchases(warehouse, sources.loaded_before(built_at).purchases)
    refresh_weekly_purchases(warehouse, sources.purchases, period)
    return _read_with_actions(warehouse.weekly_purchases)


def daily_movements(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Aggregate litres bought and sold by station, product and day directly from the fact tables."""
    sources = open_source_tables(spark, data)
    movements_df = rollups.aggregate_daily_movements(sources.sales, sources.purchases)
    return movements_df.withColumn(
        "net", cast_to_total_type(col("bought") - col("sold"))
    )


def sales_fact_append(
    spark: SparkSession,
    data: SourceTablesOrPath,
    first_until: datetime = QUARTER_CLOSE,
    second_since: datetime = REDELIVERED_SINCE,
) -> DataFrame:
    """Append sales in two overlapping batches, deduplicating by invoice line."""
    sources = open_source_tables(spark, data)
    warehouse = Warehouse.temporary(spark)
    table = warehouse.sales
    for batch in (
        sources.loaded_before(first_until),
        sources.loaded_since(second_since),
    ):
        append_delivery(warehouse, table, batch.sales)
    return table.read().select(
        "uuid", "line_no", *DAILY_KEY, "litres", "total", "loaded_at"
    )


def _read_with_actions(table: KeyedTable) -> DataFrame:
    return table.read_audited().select(*table.schema.names, "action").drop("price_sum")
