"""Segment customers by purchase frequency, volume, recency and time of day."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from tankbook import labels
from tankbook.functions.amounts import fact_total, ratio
from tankbook.functions.invoice_fields import is_identified

logger = logging.getLogger("tankbook")

NUM_SEGMENTS = 5

_MAX_ITERATIONS = 100
_SEED = 1
_MIN_TASKS = 8
_CUSTOMERS_PER_TASK = 250_000

# Points within this squared distance of a centroid are treated as equal to it (rounding error).
_SQUARED_DISTANCE_TOLERANCE = 1e-24

Centroid = list[float]


def build_customer_profiles(sales: DataFrame) -> DataFrame:
    """Build one feature row per identified customer. Idle days run to the chain's latest sale."""
    last_sale_date = sales.agg(F.max("business_date")).scalar()
    by_customer = sales.filter(is_identified("customer_tax_id")).groupBy(
        "customer_tax_id"
    )
    totals = by_customer.agg(
        fact_total("litres").alias("litres"),
        ratio(count_if(col("shift") == labels.NIGHT), count("*")).alias("night_share"),
        F.max("business_date").alias("last_seen"),
    )
    invoice_counts = by_customer.agg(count_distinct("uuid").alias("invoice_count"))
    return totals.join(invoice_counts, "customer_tax_id").select(
        "customer_tax_id",
        "invoice_count",
        ratio(col("litres"), col("invoice_count")).alias("litres_per_invoice"),
        "night_share",
        datediff(last_sale_date, "last_seen").alias("idle_days"),
    )


def assign_segments(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add each customer's k-means ``segment``, numbered by ascending purchase frequency.

    ``profiles`` is scanned several times, so it should be materialized.
    """
    customer_count, features = _standardize_features(profiles)
    if not features:
        return profiles.withColumn("segment", lit(0))

    # Seeded initialization depends on partitioning and row order, so derive both from the data alone.
    num_partitions = _MIN_TASKS + customer_count // _CUSTOMERS_PER_TASK
    training_df = (
        profiles.repartition(num_partitions, "customer_tax_id")
        .sortWithinPartitions("customer_tax_id")
        .select(array_to_vector(array(*features)).alias("features"))
    )
    model = KMeans(k=num_segments, seed=_SEED, maxIter=_MAX_ITERATIONS, tol=0.01).fit(
        training_df
    )
    if model.summary.numIter >= _MAX_ITERATIONS:
        logger.warning(
            "The customer segments still moved after %d steps", _MAX_ITERATIONS
        )
    clusters = zip(model.clusterCenters(), model.summary.clusterSizes)
    centroids = [centroid.tolist() for centroid, size in clusters if size]

    # Reseed each empty cluster with the point farthest from its nearest centroid.
    while len(centroids) < num_segments:
        candidate = struct(
            array_min(_squared_distances(features, centroids)), array(*features)
        )
        distance, farthest_point = profiles.agg(F.max(candidate)).first()[0]
        if distance <= _SQUARED_DISTANCE_TOLERANCE:
            break
        centroids.append(farthest_point)

    distances = _squared_distances(features, sorted(centroids))
    nearest_index = array_position(distances, array_min(distances)) - 1
    return profiles.withColumn("segment", nearest_index.cast("int"))


def _standardize_features(profiles: DataFrame) -> tuple[int, list[Column]]:
    """Return the customer count and non-constant features scaled to zero mean and unit variance."""
    features = [
        log("invoice_count"),
        log1p("litres_per_invoice"),
        col("night_share"),
        log1p("idle_days"),
    ]
    stat_exprs = [
        struct(avg(feature), stddev_pop(feature), F.min(feature) < F.max(feature))
        for feature in features
    ]
    customer_count, *feature_stats = profiles.agg(count("*"), *stat_exprs).first()
    return customer_count, [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(features, feature_stats)
        if has_variance
    ]


def _squared_distances(features: list[Column], centroids: list[Centroid]) -> Column:
    """Return an array of the squared Euclidean distances to each centroid."""
    squared_diffs = [
        [(value - coord) ** 2 for value, coord in zip(features, centroid)]
        for centroid in centroids
    ]
    return array(*map(sum, squared_diffs))
