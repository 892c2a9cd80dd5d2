"""Partitioning and join helpers that balance work across the cluster when data is skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64


def get_partition_count(df: DataFrame) -> int:
    """Return the larger of the default parallelism and the shuffle partition count."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_evenly(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would otherwise coalesce."""
    return df.repartition(get_partition_count(df), *keys)


def repartition_by_row_count(df: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Repartition to limit rows per task. ``df`` should be cheap to count, e.g. file paths."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, 1 + df.count() // rows_per_task), key)


def repartition_by_range(df: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Range-partition and sort a materialized table, limiting rows per task.

    Each task then accesses only a few directories, one at a time.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = 1 + df.count() // (rows_per_task * parallelism)
    return df.repartitionByRange(
        parallelism * tasks_per_core, key
    ).sortWithinPartitions(key)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan only if it has fewer partitions than the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def salt(df: DataFrame, unique_column: str) -> Column:
    """Return a salt that spreads a hot key over all tasks and is deterministic across retries."""
    return pmod(xxhash64(unique_column), get_partition_count(df))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with one row per key.

    Spark broadcasts ``lookup_df`` if it is under the session's broadcast threshold. Otherwise it
    splits the skewed partitions of ``df``, unless an operator before or after the join shares its
    partitioning. Adding a hash of the keys as an extra join key gives the join its own partitioning.
    """
    left, right = (
        side.withColumn("key_hash", xxhash64(*on)) for side in (df, lookup_df)
    )
    return left.join(right, ["key_hash", *on], how).drop("key_hash")


def bucket_id(column: str, num_buckets: int) -> Column:
    """Return a key's hash bucket. Keys are hashed as strings so that type width doesn't matter."""
    return pmod(xxhash64(col(column).cast("string")), num_buckets).cast("int")


def build_pushdown_filter(keys_df: DataFrame, max_keys: int = 1000) -> Column:
    """Build an IN predicate from a single-column DataFrame so scans can skip files and pages.

    Above ``max_keys`` rows the predicate is always true, so use it only as a pre-filter for a join.
    """
    key_values = [row[0] for row in keys_df.take(max_keys + 1)]
    return (
        col(keys_df.columns[0]).isin(key_values)
        if len(key_values) <= max_keys
        else lit(True)
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, num_words: int = 1_000_000
) -> DataFrame:
    """Keep rows whose key may be in the single-column ``keys_df``, without shuffling ``df``.

    The keys are broadcast as a Bloom filter of at most ``num_words`` 64-bit words, regardless of
    key count. At five keys per word the false positive rate is about 1%, so an exact join must
    follow. The key column must have the same name and type in both DataFrames.
    """
    hash_sql = f"xxhash64(`{keys_df.columns[0]}`)"
    word_index = expr(f"pmod(shiftright({hash_sql}, 24), {num_words})")
    bit_positions = (
        f"int(shiftright({hash_sql}, {shift}) & 63)" for shift in range(0, 24, 6)
    )
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_df = keys_df.groupBy(word_index.alias("marked_word")).agg(
        bit_or(bitmask).alias("marked_bits")
    )
    might_contain = (word_index == col("marked_word")) & (
        bitmask.bitwiseAND(col("marked_bits")) == bitmask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")
