"""Approximate line-level sales statistics computed with sketches.

Sketches are fixed-size and mergeable, so each task shuffles one per group regardless of skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tankbook.functions.calendar import month_start
from tankbook.functions.invoice_fields import is_identified
from tankbook.functions.outliers import fences
from tankbook.partitioning import join_lookup
from tankbook.schemas import STATION_PRODUCT_KEY

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Distinct counts are exact up to 2 ** DISTINCT_LOG_ENTRIES, with a 0.8% standard error above that.
DISTINCT_LOG_ENTRIES = 14

# Customers tracked per fuel. Counts are overestimated by at most 0.025% of the fuel's lines.
TRACKED_CUSTOMERS = 10_000


def estimate_line_fences(sales: DataFrame) -> DataFrame:
    """Estimate quartiles and outlier fences of litres per line for each station and product."""
    quartiles = percentile_approx(
        col("litres").cast("double"), [0.25, 0.75], QUANTILE_ACCURACY
    )
    lower, upper = fences(col("q1"), col("q3"))
    return (
        sales.groupBy(*STATION_PRODUCT_KEY)
        .agg(
            count("*").alias("line_count"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("q3"),
        )
        .withColumns({"lower_fence": lower, "upper_fence": upper})
    )


def count_outliers(sales: DataFrame, fences_df: DataFrame) -> DataFrame:
    """Add the exact number of lines outside the fences for each station and product.

    ``fences_df`` should be materialized: a sketch recomputed after executor loss may produce
    different fences.
    """
    is_outlier = (
        ~col("litres").cast("double").between(col("lower_fence"), col("upper_fence"))
    )
    outlier_counts = (
        join_lookup(sales, fences_df, STATION_PRODUCT_KEY)
        .filter(is_outlier)
        .groupBy(*STATION_PRODUCT_KEY)
        .agg(count("*").alias("outlier_count"))
    )
    return fences_df.join(outlier_counts, STATION_PRODUCT_KEY, "left").fillna(
        {"outlier_count": 0}
    )


def estimate_monthly_price_quantiles(sales: DataFrame) -> DataFrame:
    """Return the price range and approximate 5th, 50th and 95th percentiles per fuel and month."""
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    price = col("unit_price")
    quantiles = percentile_approx(
        price.cast("double"), list(probabilities.values()), QUANTILE_ACCURACY
    )
    return sales.groupBy("product_id", month_start().alias("month_start")).agg(
        count("*").alias("line_count"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
    )


def estimate_monthly_customers(sales: DataFrame) -> DataFrame:
    """Estimate distinct customers per station and month, and to date by merging monthly sketches.

    A Theta sketch keeps the smallest hashes, so duplicates and row order don't affect its estimate.
    """
    customer_hash = when(is_identified("customer_tax_id"), xxhash64("customer_tax_id"))
    cumulative_sketch = theta_union_agg("sketch", DISTINCT_LOG_ENTRIES).over(
        Window.partitionBy("station_id").orderBy("month_start")
    )
    return (
        sales.groupBy("station_id", month_start().alias("month_start"))
        .agg(
            count("*").alias("line_count"),
            theta_sketch_agg(customer_hash, DISTINCT_LOG_ENTRIES).alias("sketch"),
        )
        .withColumns(
            {
                "customers": theta_sketch_estimate("sketch"),
                "customers_to_date": theta_sketch_estimate(cumulative_sketch),
            }
        )
        .drop("sketch")
    )


def estimate_frequent_customers(
    sales: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find customers that account for at least ``min_share`` of a fuel's identified lines.

    The sketch never undercounts, so there are no false negatives, but customers just below the
    threshold may be included.
    """
    num_candidates = int(2 / min_share)
    if num_candidates > TRACKED_CUSTOMERS // 10:
        raise ValueError(
            f"A share of {min_share} is too small for the sketch to resolve."
        )
    top_k = expr(
        f"approx_top_k(customer_tax_id, {num_candidates}, {TRACKED_CUSTOMERS})"
    )
    return (
        sales.filter(is_identified("customer_tax_id"))
        .groupBy("product_id")
        .agg(top_k.alias("top"), count("*").alias("product_lines"))
        .select(
            "product_id",
            inline("top").alias("customer_tax_id", "estimated_lines"),
            "product_lines",
        )
        .filter(col("estimated_lines") / col("product_lines") >= min_share)
    )
