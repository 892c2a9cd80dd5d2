"""Shared helpers for corpus operators: table loading, row keys and size-aware lookup joins."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    lit,
    replace,
    shiftrightunsigned,
    split,
    struct,
    xxhash64,
)

from tankbook.partitioning import join_lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Row limit for broadcasting a narrow table of keys and numbers: tens of megabytes per executor.
MAX_BROADCAST_ROWS = 500_000

_MIN_SPLIT_BYTES = 4 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning across all cores if too small to split."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(num_cores) if size_bytes < num_cores * _MIN_SPLIT_BYTES else df
    )


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """Return all ``WORD_PATTERN`` matches, splitting on single spaces to avoid the regex engine."""
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def row_key(df: DataFrame, id_column: str = "doc_id", *content_columns: str) -> Column:
    """Build a join key from a row's ID and a hash of its content columns (``text`` by default).

    Joining results back on this key distinguishes rows with null or duplicate IDs.
    """
    exprs = [
        expr
        for name in content_columns or ["text"]
        for expr in (df[name], df[name].isNull())
    ]
    return struct(df[id_column].alias("id"), xxhash64(*exprs).alias("content"))


def uniform(*columns: Column) -> Column:
    """Hash ``columns`` to a uniform value in (0, 1) that is deterministic across retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is within ``max_rows``."""
    return broadcast(df) if df.count() <= max_rows else df


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized table, broadcasting it if small and splitting hot keys otherwise."""
    return join_lookup(df, broadcast_if_small(lookup_df), on, how)


def exclude_keys(df: DataFrame, key: Column, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``df`` on ``key`` against the ``key`` column of a materialized table."""
    excluded_df = broadcast_if_small(excluded_df.select("key"))
    return df.join(excluded_df, key == excluded_df["key"], "left_anti")


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each job. Use when results are materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
