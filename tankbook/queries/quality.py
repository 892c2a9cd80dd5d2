"""Data quality checks on the fact tables."""

from pyspark.sql import DataFrame, SparkSession

from tankbook.operators import catalogue, quality, rollups
from tankbook.sources.books import SourceTablesOrPath, open_source_tables


def fact_quality_report(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Count technical, business and integrity violations per station and check the 5% error target."""
    tables = open_source_tables(spark, data)
    return quality.count_quality_violations(
        tables.sales, tables.purchases, tables.stations, tables.products
    )


def registry_fact_reconciliation(
    spark: SparkSession, data: SourceTablesOrPath
) -> DataFrame:
    """Find invoice mismatches between the registry and fact tables, e.g. after an interrupted load."""
    tables = open_source_tables(spark, data)
    return quality.find_registry_mismatches(
        tables.registry, tables.sales, tables.purchases
    )


def activity_bounds(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Return each pair's transaction date range, to find idle active pairs and inactive pairs in use."""
    tables = open_source_tables(spark, data)
    pairs = catalogue.get_active_pairs(tables.stations, tables.products)
    return quality.summarize_pair_activity(
        pairs, rollups.aggregate_daily_movements(tables.sales, tables.purchases)
    )


def late_invoice_impact(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Return the backfill start date per station and fuel for each load with late-arriving invoices."""
    tables = open_source_tables(spark, data)
    return quality.summarize_late_arrivals(tables.sales, tables.purchases)
