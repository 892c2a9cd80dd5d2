"""Classify invoice files as processed, duplicate or failed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    when,
)

from tankbook import labels
from tankbook.functions.amounts import percent
from tankbook.operators.invoices import deduplicate_folder_listings
from tankbook.partitioning import salt

# Sort keys that determine which valid copy of an invoice is kept.
FOLDER_ORDER = ("entry_id", "file_path")
ARRIVAL_ORDER = ("modified_at", "file_path")

# Tables that may already contain an invoice, in order of reporting priority.
DEDUP_SOURCES = ["registry", "sales", "purchases"]


def fingerprint(invoices: DataFrame) -> DataFrame:
    """Add a ``digest`` and null out the ``content`` of valid invoices to avoid shuffling it."""
    failed_content = when(isnotnull("reason"), col("content"))
    return invoices.withColumns(
        {"digest": sha2("content", 256), "content": failed_content}
    )


def sightings(df: DataFrame, source_name: str) -> DataFrame:
    """Select each row's ``uuid``, with the source table's name as ``seen_in``."""
    return df.select("uuid", lit(source_name).alias("seen_in"))


def deduplicate_seen_uuids(seen_uuids: DataFrame) -> DataFrame:
    """Return one row per ``uuid``, with its highest-priority source as ``seen_in``."""
    min_position = F.min(array_position(lit(DEDUP_SOURCES), col("seen_in")))
    return seen_uuids.groupBy("uuid").agg(
        lit(DEDUP_SOURCES)[min_position - 1].alias("seen_in")
    )


def judge(
    invoices: DataFrame, stored: DataFrame, order: Sequence[str] = FOLDER_ORDER
) -> DataFrame:
    """Add each file's ``outcome``, plus ``seen_in``, ``first_path``, ``same_bytes`` for duplicates.

    The first valid copy of a new uuid is processed, regardless of kind or station. Later copies
    are duplicates even if invalid; earlier invalid copies fail and do not reserve the uuid.
    Only processed files keep their ``lines``, and only failed files keep their ``content``.

    ``stored`` holds the uuids and source tables of previously loaded invoices. ``invoices`` must be
    fingerprinted and is read three times, so it should be materialized. That also gives Spark size
    statistics: a small load's uuids are broadcast to filter ``stored`` during the scan, and only
    a large load requires shuffling the distinct stored uuids.
    """
    # Salt to avoid skew: pre-aggregate copies per salt bucket, then combine the buckets per uuid.
    salted = invoices.withColumn("slice", salt(invoices, "file_path"))
    with_uuid = salted.filter(isnotnull("uuid"))
    sort_key = struct(*order)
    candidate = when(isnull("reason"), struct(sort_key.alias("place"), "digest"))
    existing_uuids = deduplicate_seen_uuids(stored).join(
        with_uuid.select("uuid").distinct(), "uuid", "left_semi"
    )
    uuid_window = Window.partitionBy("uuid")
    duplicate_groups = (
        with_uuid.groupBy("uuid", "slice")
        .agg(F.min(candidate).alias("winner"), count("*").alias("copies"))
        .withColumn("winner", F.min("winner").over(uuid_window))
        .withColumn("copies", F.sum("copies").over(uuid_window))
        .join(existing_uuids, "uuid", "left")
        .filter("copies > 1 OR seen_in IS NOT NULL")
    )

    already_loaded = isnotnull("seen_in")
    is_batch_duplicate = ~already_loaded & (sort_key > col("winner.place"))
    outcome = (
        when(already_loaded | is_batch_duplicate, labels.DUPLICATE)
        .when(isnotnull("reason"), labels.FAILED)
        .otherwise(labels.PROCESSED)
    )
    outcome_cols = {
        "outcome": outcome,
        "seen_in": when(is_batch_duplicate, "batch").otherwise(col("seen_in")),
        "first_path": when(is_batch_duplicate, col("winner.place.file_path")),
        "same_bytes": when(is_batch_duplicate, col("digest") == col("winner.digest")),
        "lines": when(outcome == labels.PROCESSED, col("lines")),
        "content": when(outcome == labels.FAILED, col("content")),
    }
    joined = salted.join(duplicate_groups, ["uuid", "slice"], "left")
    return joined.withColumns(outcome_cols).drop("slice", "winner")


def with_outcome(classified: DataFrame, outcome: str) -> DataFrame:
    return classified.filter(col("outcome") == outcome)


def count_files_per_folder(
    classified: DataFrame, folders: DataFrame, **predicates: Column
) -> DataFrame:
    """Count files by outcome and any extra ``predicates`` for each listed folder, even if empty."""
    outcome = col("outcome")
    counts = classified.groupBy("folder").agg(
        count("*").alias("file_count"),
        count_if(outcome == labels.PROCESSED).alias("processed"),
        count_if(outcome == labels.DUPLICATE).alias("duplicates"),
        count_if(outcome == labels.FAILED).alias("errors"),
        F.sum("fact_count").alias("fact_count"),
        *[count_if(predicate).alias(name) for name, predicate in predicates.items()],
    )
    return (
        deduplicate_folder_listings(folders)
        .drop("entry_id")
        .join(counts, "folder", "left")
        .fillna(0, counts.columns[1:])
        .withColumn("error_pct", percent(col("errors"), col("file_count")))
    )
