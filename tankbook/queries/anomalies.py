"""Volume and price anomaly queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tankbook.functions.outliers import USUAL, Thresholds
from tankbook.operators import anomalies, catalogue, rollups
from tankbook.operators.masked_anomalies import detect_anomalies_iteratively
from tankbook.plans.models import compute_active_series, refresh_anomalies
from tankbook.queries.defaults import QUARTER_CLOSE
from tankbook.sources.books import Books, SourceTablesOrPath, open_source_tables
from tankbook.sources.warehouse import Warehouse


def volume_anomalies(
    spark: SparkSession, data: SourceTablesOrPath, thresholds: Thresholds = USUAL
) -> DataFrame:
    """Store and return the daily volumes flagged by both the z-score and IQR tests."""
    warehouse = Warehouse.temporary(spark)
    refresh_anomalies(
        warehouse, compute_active_series(open_source_tables(spark, data)), thresholds
    )
    return warehouse.anomalies.read()


def anomaly_table_refresh(
    spark: SparkSession, data: SourceTablesOrPath, built_at: datetime = QUARTER_CLOSE
) -> DataFrame:
    """Return the inserts, updates and deletes from refreshing anomalies stored at ``built_at``."""
    books = open_source_tables(spark, data)
    warehouse = Warehouse.temporary(spark)
    refresh_anomalies(warehouse, compute_active_series(books.loaded_before(built_at)))
    previous_anomalies = warehouse.anomalies.read()
    refresh_anomalies(warehouse, compute_active_series(books))
    return anomalies.changes(previous_anomalies, warehouse.anomalies.read())


def volume_anomalies_iterated(
    spark: SparkSession, data: SourceTablesOrPath
) -> DataFrame:
    """Detect volume anomalies iteratively, excluding previously flagged days on each pass."""
    return detect_anomalies_iteratively(
        compute_active_series(open_source_tables(spark, data))
    )


def series_baselines(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Return each active pair's summary statistics, IQR fences and eligibility for the models."""
    return anomalies.describe_series(
        *_get_series_and_pairs(open_source_tables(spark, data))
    )


def series_zscore(
    spark: SparkSession, data: SourceTablesOrPath, thresholds: Thresholds = USUAL
) -> DataFrame:
    """Return each scored day's z-score and IQR test, to inspect near misses and tune thresholds."""
    return anomalies.z_scores(
        compute_active_series(open_source_tables(spark, data)), thresholds
    )


def anomaly_threshold_tuning(
    spark: SparkSession,
    data: SourceTablesOrPath,
    z_thresholds: Sequence[float] = (2, 3, 4),
    fence_factors: Sequence[float] = (1, 1.5, 3),
    min_days: int = USUAL.min_days,
) -> DataFrame:
    """Count flagged days per series for each combination of z-score threshold and IQR factor."""
    series = compute_active_series(open_source_tables(spark, data))
    return anomalies.compare_settings(series, z_thresholds, fence_factors, min_days)


def anomaly_severity_counts(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Count each active pair's anomalies by severity, or report why the pair was skipped."""
    return anomalies.severity_counts(
        *_get_series_and_pairs(open_source_tables(spark, data))
    )


def anomaly_overlay(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Return the full history of daily litres with anomalies flagged."""
    return anomalies.overlay(*_get_series_and_pairs(open_source_tables(spark, data)))


def anomaly_calendar_profile(
    spark: SparkSession, data: SourceTablesOrPath
) -> DataFrame:
    """Count anomalies by day of month to reveal clusters, such as the day before payday."""
    return anomalies.day_of_month_profile(
        compute_active_series(open_source_tables(spark, data))
    )


def price_anomalies(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Return outliers in each known pair's daily mean price, by descending absolute z-score."""
    books = open_source_tables(spark, data)
    daily_sales = rollups.daily_sales(books.sales)
    return anomalies.unusual_prices(daily_sales, books.stations, books.products)


def _get_series_and_pairs(books: Books) -> tuple[DataFrame, DataFrame]:
    return rollups.aggregate_daily_litres(books.sales), catalogue.get_active_pairs(
        books.stations, books.products
    )
