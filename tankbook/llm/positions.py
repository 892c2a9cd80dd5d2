"""Assign row numbers within groups that are too large to sort in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tankbook.partitioning import join_lookup
from tankbook.sources.scratch import materialize


def with_group_positions(
    df: DataFrame, group_column: str, *order_columns: str
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the group's ``size``.

    Rows are range-partitioned and sorted locally, so the cumulative sum only runs over one count
    per group and partition. ``df`` is scanned twice and should be materialized. ``group_column``
    must not contain nulls.
    """
    sorted_df = df.repartitionByRange(
        group_column, *order_columns
    ).sortWithinPartitions(group_column, *order_columns)
    id_columns = {
        "range": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    sorted_df = materialize(sorted_df.withColumns(id_columns), "ranges")

    partition_stats = sorted_df.groupBy(group_column, "range")
    partition_stats = partition_stats.agg(
        count("*").alias("n"), F.min("serial").alias("from")
    )
    group_window = Window.partitionBy(group_column)
    offset = F.sum("n").over(group_window.orderBy("range")) - col("n")
    partition_stats = partition_stats.withColumns(
        {"shift": offset - col("from"), "size": F.sum("n").over(group_window)}
    )
    position = (col("serial") + col("shift")).alias("position")
    return join_lookup(sorted_df, partition_stats, [group_column, "range"]).select(
        *df.columns, position, "size"
    )
