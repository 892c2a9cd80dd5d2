"""Incrementally maintain token totals by source, language and tokenizer version.

Every change is a signed ledger entry: an insert adds a document's count, a delete subtracts it, and
an update does both. A batch's totals are the previous totals plus its own entries, so no text is
read or tokenized twice. Entries are hash-partitioned and sorted by id, so looking up the previous
counts of a few documents reads only a few pages of the matching partitions.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, isnull, lit, struct
from pyspark.sql.types import StructType

from tankbook.frames import create_empty_df, union_by_name
from tankbook.llm.batches import split_batches_by_bytes
from tankbook.llm.corpus import text_or_empty
from tankbook.llm.tokenizing import BATCH_BYTES, Encoder, TokenizerFile
from tankbook.partitioning import bucket_id, build_pushdown_filter
from tankbook.shipping import register_module_by_value
from tankbook.sources.folders import Folder

register_module_by_value(__name__)

GROUP_COLUMNS = ["source", "lang", "tokenizer"]
MEASURE_COLUMNS = ["n_docs", "n_tokens"]

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)
_ENTRIES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return one ledger entry per row. Null and empty texts count as documents with 0 tokens."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            encoder = encoder or Encoder(tokenizer)
            counts = np.diff(encoder.encode(batch["text"])[1])
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))

    texts = docs.select("doc_id", "source", "lang", text_or_empty().alias("text"))
    counts = texts.mapInArrow(
        count_batches, texts.drop("text").schema.add("n_tokens", "long")
    )
    return counts.withColumns({"tokenizer": lit(tokenizer.version), "n_docs": lit(1)})


def negate_entries(entries: DataFrame) -> DataFrame:
    """Negate the measure columns to produce reversal entries."""
    return entries.withColumns({name: -col(name) for name in MEASURE_COLUMNS})


class TokenLedger:
    """A single-writer ledger of signed entries and their running totals, stored in a directory.

    Each batch attempt writes to a new directory and becomes visible only once its commit marker
    exists. Commits are idempotent, so a failed batch can safely be retried. A null source or
    language forms its own group, and groups whose totals reach zero are dropped. An empty ledger
    has no totals. The number of ``buckets`` is fixed by the first batch.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32):
        self._spark = spark
        self._home = Folder(spark, path)
        self._buckets = buckets
        self._batches, self._markers = self._home / "batches", self._home / "committed"

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per source, language and tokenizer version."""
        return self._read(
            _TOTALS_SCHEMA, [f"{name}/totals" for name in self._markers.names()[-1:]]
        )

    def commit(self, batch_id: str, entries: DataFrame) -> bool:
        """Apply signed entries without reading earlier ones. Return False if already committed."""
        committed = self._markers.names()
        if _is_batch_committed(batch_id, committed):
            return False
        name = f"{len(committed):09d}-{_batch_tag(batch_id)}-{uuid.uuid4().hex}"
        bucketed = entries.to(StructType.fromDDL(_ENTRIES_SCHEMA)).withColumn(
            "bucket", self._bucket()
        )
        bucketed = bucketed.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "doc_id"
        )
        bucketed.write.partitionBy("bucket").parquet(
            (self._batches / name / "entries").path
        )
        totals = union_by_name(
            self.totals(), self._read(_ENTRIES_SCHEMA, [f"{name}/entries"])
        )
        _sum_entries(totals, GROUP_COLUMNS).write.parquet(
            (self._batches / name / "totals").path
        )
        (self._markers / name).create()
        return True

    def update(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Commit a batch of upserts and deletes, looking up and reversing the previous counts.

        ``counts`` are upserted by id and tokenizer, even if the source or language changed; rows
        with the same id in a batch are all counted. Ids in ``deleted`` have their previous counts
        removed for every tokenizer, and unknown ids are ignored. Id matching is null-safe.
        ``counts`` is read more than once, so materialize it first if it is expensive to compute.
        """
        if _is_batch_committed(batch_id, self._markers.names()):
            return False
        empty_df = self._read(_ENTRIES_SCHEMA, [])
        counts = empty_df if counts is None else counts.select(*empty_df.columns)
        deleted = empty_df if deleted is None else deleted
        join_key = struct(col("doc_id").cast("long").alias("doc_id")).alias("id")
        changes = union_by_name(
            counts.select(join_key, "tokenizer"),
            deleted.select(join_key, lit(True).alias("gone")),
        )
        changes = changes.groupBy("id").agg(
            collect_set("tokenizer").alias("recounted"), F.max("gone").alias("gone")
        )
        ids = union_by_name(counts.select("doc_id"), deleted.select("doc_id"))
        existing = self._entries_near(ids).select("*", join_key)
        existing = existing.join(changes, "id").filter(
            "gone OR array_contains(recounted, tokenizer)"
        )
        return self.commit(
            batch_id,
            union_by_name(
                counts,
                negate_entries(_sum_entries(existing, ["doc_id", *GROUP_COLUMNS])),
            ),
        )

    def _bucket(self) -> Column:
        return bucket_id("doc_id", self._home.settle("buckets", self._buckets))

    def _entries_near(self, ids: DataFrame) -> DataFrame:
        """Read all entries for ``ids``. The result may include other ids from the same buckets."""
        bucket_dirs = {
            f"bucket={row[0]}"
            for row in ids.select(self._bucket()).distinct().collect()
        }
        folders = [
            f"{name}/entries/{bucket}"
            for name in self._markers.names()
            for bucket in bucket_dirs.intersection(
                (self._batches / name / "entries").names()
            )
        ]
        return self._read(_ENTRIES_SCHEMA, folders).filter(
            build_pushdown_filter(ids) | isnull("doc_id")
        )

    def _read(self, schema: str, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, StructType.fromDDL(schema))
        reader = self._spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*[(self._batches / folder).path for folder in folders])


def _batch_tag(batch_id: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_OID, batch_id).hex


def _is_batch_committed(batch_id: str, markers: list[str]) -> bool:
    return _batch_tag(batch_id) in (name.split("-")[1] for name in markers)


def _sum_entries(entries: DataFrame, keys: list[str]) -> DataFrame:
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in MEASURE_COLUMNS]
    return entries.groupBy(*keys).agg(*sums).filter("n_docs <> 0 OR n_tokens <> 0")
