"""Group documents whose SimHash fingerprints (Charikar, 2002) differ in only a few bits.

Fingerprints are deduplicated first, so exact copies add no comparison cost and document pairs are
never enumerated. ``pigeonring`` finds the matching pairs among the distinct fingerprints.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct

from tankbook.llm.components import connected_components
from tankbook.llm.corpus import join_lookup_table, row_key, text_or_empty, exclude_keys
from tankbook.llm.pigeonring import find_hamming_pairs
from tankbook.partitioning import join_lookup
from tankbook.shipping import register_module_by_value
from tankbook.sources.scratch import materialize

register_module_by_value(__name__)

HASH_SEED = 42

_SHINGLES_PER_CHUNK = 1 << 15


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash as a signed long: the bitwise majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLES_PER_CHUNK].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``key`` and ``fingerprint`` of every row."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": pa.array(fingerprints, "int64")}
            )

    texts = docs.select(
        row_key(docs).alias("key"), text_or_empty().cast("binary").alias("text")
    )
    return texts.mapInArrow(
        fingerprint_batches, texts.select("key").schema.add("fingerprint", "long")
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest non-null id in the row's connected component, including its
    own, and is null only if all those ids are null. Null and blank texts have fingerprint 0, which
    is matched like any other.

    Duplicate rows get identical results, extra columns are ignored, and empty input returns no
    rows. Each text is split in one pass, which takes about ten times its size in memory.
    """
    fingerprints, fingerprint_groups, representatives = _find_duplicate_components(
        docs, shingle_words, max_distance
    )
    labels = join_lookup(fingerprint_groups, representatives, ["root"]).select(
        "fingerprint", "leader"
    )
    return join_lookup(fingerprints, labels, ["fingerprint"]).select(
        col("key.id").alias("doc_id"),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row with the smallest id per near-duplicate group, with all its columns."""
    fingerprints, _, representatives = _find_duplicate_components(
        docs, shingle_words, max_distance
    )
    representatives = representatives.select(
        col("leader").alias("key"), lit(True).alias("leads")
    )
    key_counts = (
        fingerprints.groupBy("key").count().join(representatives, "key", "left")
    )
    # Join the texts only against the keys of rows to drop and of duplicated representatives.
    excluded_keys = materialize(
        key_counts.filter("leads IS NULL OR count > 1"), "exceptions"
    )
    unique_docs = exclude_keys(docs, row_key(docs), excluded_keys)
    duplicate_keys = excluded_keys.filter("leads")
    return (
        unique_docs
        if duplicate_keys.isEmpty()
        else unique_docs.union(_deduplicate_by_key(docs, duplicate_keys.select("key")))
    )


def _deduplicate_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row per key in ``keys``. Map-side aggregation avoids shuffling every duplicate."""
    non_text_columns = struct(
        *[docs[f"`{name}`"] for name in docs.columns if name != "text"]
    )
    duplicates = docs.join(keys, row_key(docs) == keys["key"], "left_semi").select(
        row_key(docs).alias("key"),
        struct("*").alias("row"),
        non_text_columns.cast("string").alias("rank"),
    )
    return (
        duplicates.groupBy("key")
        .agg(min_by("row", "rank").alias("row"))
        .select("row.*")
    )


def _find_duplicate_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's fingerprint, each fingerprint's ``root`` and each root's ``leader`` key."""
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    min_key = F.min(struct(col("key.id").isNull().alias("unnamed"), "key"))
    fingerprint_groups = materialize(
        fingerprints.groupBy("fingerprint").agg(min_key.alias("first")), "classes"
    )

    roots = connected_components(find_hamming_pairs(fingerprint_groups, max_distance))
    roots = materialize(roots.withColumnRenamed("node", "fingerprint"), "roots")
    fingerprint_groups = join_lookup_table(
        fingerprint_groups, roots, ["fingerprint"], "left"
    )
    fingerprint_groups = fingerprint_groups.withColumn(
        "root", coalesce("root", "fingerprint")
    )
    return (
        fingerprints,
        fingerprint_groups,
        fingerprint_groups.groupBy("root").agg(F.min("first")["key"].alias("leader")),
    )
