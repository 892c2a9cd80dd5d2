"""Approximate aggregations over sale lines, and customer segmentation."""

from pyspark.sql import DataFrame, SparkSession

from tankbook.operators import segments, sketches
from tankbook.sources.books import SourceTablesOrPath, open_source_tables
from tankbook.sources.scratch import materialize


def approx_line_fences(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Estimate IQR fences for litres per line and count outliers per station-product pair."""
    sales = open_source_tables(spark, data).sales
    return sketches.count_outliers(
        sales, materialize(sketches.estimate_line_fences(sales), "fences")
    )


def approx_price_quantiles(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Estimate selling price quantiles per fuel and month."""
    return sketches.estimate_monthly_price_quantiles(
        open_source_tables(spark, data).sales
    )


def approx_distinct_customers(
    spark: SparkSession, data: SourceTablesOrPath
) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts per station."""
    return sketches.estimate_monthly_customers(open_source_tables(spark, data).sales)


def approx_frequent_customers(
    spark: SparkSession, data: SourceTablesOrPath
) -> DataFrame:
    """Estimate which customers account for at least 0.5% of a fuel's sale lines."""
    return sketches.estimate_frequent_customers(open_source_tables(spark, data).sales)


def customer_segments(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Assign customers to five segments by purchase frequency, volume, recency and timing."""
    profiles = segments.build_customer_profiles(open_source_tables(spark, data).sales)
    return segments.assign_segments(materialize(profiles, "profiles"))
