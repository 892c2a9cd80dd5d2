"""Queries that run each corpus operator with its default settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from tankbook.llm import (
    decontamination,
    html_extraction,
    licenses,
    merkle,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    sharding,
    spelling,
    token_files,
    toxicity,
)
from tankbook.llm.corpus import read_table, row_key, text_or_empty
from tankbook.llm.license_rules import BASE
from tankbook.llm.tokenizing import TokenizerFile, tokenizer_path
from tankbook.sources.scratch import materialize, create_scratch_folder

SHARD_COUNT = 24
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
MIN_VARIANT_LENGTH = 6
PASSAGE_WORDS = 50
PASSAGE_BYTES = 4 * PASSAGE_WORDS

_ID_BYTES = 8


def shard_placement(
    spark: SparkSession, data_dir: str, num_shards: int = SHARD_COUNT
) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling out by one shard.

    ``size`` and ``text_crc32`` let readers verify a shard. ``law`` records the sharding strategy:
    placement depends only on the key.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + _ID_BYTES).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = sharding.assign_shards(docs, sharding.build_uniform_tree(num_shards))
    resharded = sharding.with_shard_placement(
        assigned, sharding.build_uniform_tree(num_shards + 1), prefix="grown_"
    )
    return resharded.select(
        *docs.columns, "shard", "slot", "grown_shard", "region", "rack"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and flag, with the shares of the balanced mix."""
    profiles, _ = mixing.profile_documents(read_table(spark, data_dir, "documents"))
    profiles = materialize(profiles, "profiles")
    dimensions = mixing.dimension_columns()
    cells = mixing.calibrate_sampling_probabilities(
        profiles, col("n_tokens"), dimensions
    )
    return mixing.draw(profiles, dimensions, cells)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the closest match."""
    return decontamination.flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, base rule result and quality filter decision."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
        "judged_by",
    )


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of bytes removed from each document and a digest of the remaining text.

    Only repeats of at least 400 bytes are removed, which misses passages of 50 short words.
    ``n_repeated`` therefore counts the bytes in repeats of at least 200 bytes, and
    ``repeats_passage`` flags whether any of those has more than 50 words.
    """
    docs = read_table(spark, data_dir, "documents")
    original_stats = docs.select(
        row_key(docs).alias("key"),
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        sha2(text_or_empty(), 256).alias("whole_sha256"),
    )
    repeat_stats = repeated_passages.find_repeats(
        docs, reported_bytes=PASSAGE_BYTES
    ).selectExpr(
        "key",
        "length(kept) AS n_kept",
        "size(spans) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "array_max(reported.n_words) AS most_words",
        "aggregate(reported, 0L, (n, span) -> n + span.end - span.start) AS n_repeated",
    )
    return original_stats.join(repeat_stats, "key", "left").selectExpr(
        "key.id AS doc_id",
        "n_bytes",
        "coalesce(n_bytes - n_kept, 0) AS n_removed",
        "coalesce(n_spans, 0L) AS n_spans",
        "coalesce(kept_sha256, whole_sha256) AS kept_sha256",
        f"coalesce(most_words > {PASSAGE_WORDS}, false) AS repeats_passage",
        "coalesce(n_repeated, 0) AS n_repeated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% ``held_out`` labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    model = toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars, "n_shared_lines")


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output_dir = output_dir or create_scratch_folder(spark, "token-files").path
    tokenizer = TokenizerFile.load(spark, tokenizer_path(TOKENIZER_FILE))
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer, EOS_TOKEN_ID
    )
    tokenized_docs = token_files.read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's digest and its Merkle inclusion proof for the dataset root."""
    return merkle.build_manifest(read_table(spark, data_dir, "documents"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of its base phrase matches.

    Base phrases are the four most common license names. They are counted and keep their labels
    even when they occur inside a more specific detection.
    """
    scan_results = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    scan_results = scan_results.withColumn(
        "base", F.filter("detections", lambda detection: detection["kind"] == BASE)
    )
    return scan_results.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, labels)), ',') AS labels",
        "score",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word to the more frequent spelling that it is a variant of, if any."""
    words = spelling.extract_words(
        read_table(spark, data_dir, "documents"), MIN_VARIANT_LENGTH
    )
    return spelling.group_variants(spelling.build_vocabulary(words, MIN_VARIANT_LENGTH))
