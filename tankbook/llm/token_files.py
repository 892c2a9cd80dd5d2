"""Write a corpus as Huffman-coded token ids sorted by ``doc_id``, and read it back.

The output is a directory of three Parquet tables, so it works on any storage that Spark supports:

- ``code``: the code ``length`` in bits of each ``id`` that occurs, and the ids per ``block``.
- ``documents``: files sorted by id, with each document's ``bits`` and their ``checkpoints``, its
  ``n_tokens``, its partition (``part``) and its token ``offset`` within that partition.
- ``parts``: each partition's global token offset, ``first_token``. This table is written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id

from tankbook.llm import huffman
from tankbook.llm.batches import (
    to_binary_array,
    split_batches_by_bytes,
    lengths_to_offsets,
    to_bytes_and_offsets,
)
from tankbook.llm.corpus import text_or_empty
from tankbook.llm.tokenizing import BATCH_BYTES, Encoder, TokenizerFile
from tankbook.shipping import register_module_by_value
from tankbook.sources.scratch import short_lived_folder

register_module_by_value(__name__)

_ENCODED_SCHEMA = (
    "doc_id long, offset long, n_tokens long, checkpoints array<long>, bits binary"
)
_ENCODE_BATCH_SIZE = 1 << 17
_DECODE_BATCH_SIZE = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerFile,
    eos_id: int,
    max_code_length: int = 18,
    block_size: int = 256,
) -> None:
    """Tokenize each full text, append ``eos_id``, and write the ids to a new directory at ``path``.

    One Huffman code is built from corpus-wide token frequencies. A null or empty text yields only
    ``eos_id``. Every row is written: null ids sort first, and rows with the same id are ordered by
    content. Other columns are ignored, and empty input produces files with no documents.
    """
    spark = docs.sparkSession
    vocab_size = max(tokenizer.size, eos_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)
    with short_lived_folder(spark, "tokens") as scratch:
        staging_path = (scratch / "ids").path
        _tokenize(docs, tokenizer, eos_id, id_dtype).write.parquet(
            staging_path, compression="zstd"
        )
        tokens = spark.read.parquet(staging_path)
        code_lengths = huffman.compute_code_lengths(
            _count_token_ids(tokens, vocab_size, id_dtype), max_code_length
        )
        sorted_docs = tokens.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "ids"
        )
        encoded = _encode(sorted_docs, code_lengths, block_size, id_dtype)
        encoded.withColumn("part", spark_partition_id()).write.parquet(
            f"{path}/documents", compression="none"
        )

    used_ids = np.flatnonzero(code_lengths)
    code_table = spark.createDataFrame(
        pa.table({"id": used_ids, "length": code_lengths[used_ids].astype(np.int32)})
    )
    code_table.withColumn("block", lit(block_size)).coalesce(1).write.parquet(
        f"{path}/code"
    )

    parts = spark.read.parquet(f"{path}/documents").groupBy("part")
    parts = parts.agg(F.sum("n_tokens").alias("n_tokens"))
    part_offset = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    parts.select("part", part_offset.alias("first_token")).write.parquet(
        f"{path}/parts"
    )


def read_token_files(spark: SparkSession, path: str, where: str = "true") -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32).

    ``start`` is the document's global token offset. ``where`` is a SQL predicate on the first three
    columns; only matching documents are decoded.
    """
    code_table = spark.read.parquet(f"{path}/code").toArrow()
    used_ids = code_table["id"].to_numpy()
    block_size = int(code_table["block"].to_numpy().max(initial=1))
    code_lengths = np.zeros(used_ids.max(initial=0) + 1, np.uint8)
    code_lengths[used_ids] = code_table["length"].to_numpy()

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = huffman.CanonicalHuffmanCode(code_lengths, block_size)
        for batch in split_batches_by_bytes(batches, "bits", _DECODE_BATCH_SIZE):
            counts = batch["n_tokens"].to_numpy()
            checkpoints = batch["checkpoints"].flatten()
            ids = code.decode(
                *to_bytes_and_offsets(batch["bits"]), checkpoints.to_numpy(), counts
            )
            ids = to_binary_array(
                ids.astype("<u4", copy=False), lengths_to_offsets(counts)
            )
            yield batch.select(["doc_id", "start", "n_tokens"]).append_column(
                "ids", ids
            )

    # Safe to broadcast: the table has one row per write task.
    parts = broadcast(spark.read.parquet(f"{path}/parts"))
    return (
        spark.read.parquet(f"{path}/documents")
        .join(parts, "part")
        .selectExpr(
            "doc_id", "first_token + offset AS start", "n_tokens", "checkpoints", "bits"
        )
        .filter(where)
        .mapInArrow(
            decode_batches, "doc_id long, start long, n_tokens long, ids binary"
        )
    )


def _tokenize(
    docs: DataFrame, tokenizer: TokenizerFile, eos_id: int, id_dtype: np.dtype
) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            encoder = encoder or Encoder(tokenizer)
            ids, offsets = encoder.encode(batch["text"])
            ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
            ids_with_eos = to_binary_array(
                ids_with_eos, offsets + np.arange(len(offsets))
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids_with_eos})

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_batches, "doc_id long, ids binary")


def _count_token_ids(
    tokens: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Count the occurrences of each token id, pre-aggregating within each task."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches_by_bytes(batches, "ids", BATCH_BYTES):
            counts += np.bincount(
                to_bytes_and_offsets(batch["ids"])[0].view(id_dtype),
                minlength=vocab_size,
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        tokens.select("ids").mapInArrow(count_batches, "id long, n long").groupBy("id")
    )
    totals = totals.agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode(
    sorted_docs: DataFrame,
    code_lengths: np.ndarray,
    block_size: int,
    id_dtype: np.dtype,
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = huffman.CanonicalHuffmanCode(code_lengths, block_size)
        tokens_written = 0
        for batch in split_batches_by_bytes(batches, "ids", _ENCODE_BATCH_SIZE):
            data, offsets = to_bytes_and_offsets(batch["ids"])
            offsets //= id_dtype.itemsize
            bits, byte_offsets, checkpoints = code.encode(data.view(id_dtype), offsets)
            block_offsets = lengths_to_offsets(
                code.block_counts(np.diff(offsets))
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "checkpoints": pa.ListArray.from_arrays(block_offsets, checkpoints),
                    "bits": to_binary_array(bits, byte_offsets),
                }
            )
            tokens_written += offsets[-1]

    return sorted_docs.mapInArrow(encode_batches, _ENCODED_SCHEMA)
