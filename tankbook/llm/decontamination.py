"""Find documents that contain an exact or near-duplicate copy of a benchmark item.

1. Texts are lowercased, stripped of punctuation and split into overlapping word shingles. Shingles
   common to many items are down-weighted, so that shared instructions don't count as a leak.
2. Each document window with the same length as some item gets a weighted SimHash. Only *hits*, the
   shingles found in items of that length, contribute, so almost none of the corpus is shuffled.
3. A multi-index of fingerprint blocks (Norouzi et al., 2012) finds every item within the radius.
4. Candidates are verified by exact similarity: the weighted fraction of the item's words covered by
   a shingle shared with the window. A changed word thus costs one word, not all of its shingles.

Hits are kept as rows, and both SimHash votes and similarities are running sums over them, so the
cost scales with the number of hits rather than with hits times item length.

Implemented entirely with native Spark expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    lower,
    min_by,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tankbook.frames import union_by_name
from tankbook.llm.corpus import join_lookup_table, row_key, text_or_empty, exclude_keys
from tankbook.partitioning import join_lookup
from tankbook.sources.scratch import materialize

# Thai and Lao, Burmese, Khmer, kana and Han have no spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
    r"\x{20000}-\x{3FFFF}"
)
_WORD_PATTERN = rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[\p{{L}}\p{{M}}\p{{N}}]"

_BLOCK_BITS = 8
_NUM_BLOCKS = 64 // _BLOCK_BITS

# Weight of a shingle found in at most one item. Integer weights make sums order-independent.
_FULL_WEIGHT = 1000

# Maximum Bloom filter size in 64-bit words: a 1% false positive rate at ten million shingles.
_SIEVE_WORDS = 2_000_000


@dataclass(frozen=True)
class MatchConfig:
    """Match settings: a leak must be within Hamming ``radius`` and reach similarity ``threshold``.

    A window with 80% of an item's shingles differs from it in 9 bits on average, and one with half
    of them in 16. Raise ``min_words`` if some items are short enough to appear in any text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 15
    min_words: int = 1

    def __post_init__(self):
        too_short = min(self.shingle_words, self.min_words) < 1
        if too_short or not 0 < self.threshold <= 1 or not 0 <= self.radius <= 64:
            raise ValueError(f"These settings are out of range: {self}")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document-item match, given a benchmark of ``item_id`` and ``text``.

    Each row has the document's ``key``, ``item_id``, and the ``similarity`` and zero-based
    ``first_word`` of the best window, the earliest on ties. An item shorter than a shingle is
    treated as one shingle and must match in full. Null texts, texts without words and empty tables
    produce no matches. Duplicate rows count once, and extra columns are ignored. Each text is
    tokenized into a single array, which takes a few times the text's size in memory.
    """
    items = materialize(_build_item_shingles(benchmark, config), "items")
    hits = materialize(_find_shingle_hits(docs, items, config), "hits")
    windows = materialize(_fingerprint_windows(hits, config), "windows")
    item_hashes = items.groupBy("item", "size").agg(
        _simhash("sum({})".format).alias("fingerprint")
    )
    neighbours = _join_within_hamming_radius(
        windows.select("size", "fingerprint").distinct(), item_hashes, config.radius
    )
    candidates = materialize(
        join_lookup(windows, neighbours, ["size", "fingerprint"]), "candidates"
    )

    best = F.max(struct("similarity", (-col("at")).alias("earliness")))
    return (
        _score_candidates(candidates, hits, items, config)
        .filter(col("similarity") >= config.threshold)
        .groupBy("key", col("item.id").alias("item_id"))
        .agg(
            best["similarity"].alias("similarity"),
            (-best["earliness"]).alias("first_word"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match for each input row.

    The match's ``item_id``, ``similarity`` and ``first_word`` are null for a clean document. Ties
    are broken by the smallest item ID.
    """
    best_match = min_by(
        struct("item_id", "similarity", "first_word"),
        struct(-col("similarity"), "item_id"),
    )
    leaks = find_leaks(docs, benchmark, config).groupBy("key")
    leaks = leaks.agg(count("*").alias("n_items"), best_match.alias("closest"))
    return (
        docs.select(row_key(docs).alias("key"))
        .join(leaks, "key", "left")
        .select(
            col("key.id").alias("doc_id"),
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "closest.*",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that match no benchmark item, preserving all columns."""
    leaks = find_leaks(docs, benchmark, config).select("key")
    return exclude_keys(docs, row_key(docs), materialize(leaks, "leaks"))


def _tokenize(df: DataFrame, id_column: str) -> DataFrame:
    words = regexp_extract_all(lower(text_or_empty()), lit(_WORD_PATTERN), 0)
    return df.select(row_key(df, id_column).alias("key"), words.alias("words"))


def _shingle_hash(length: int) -> Column:
    """Hash up to ``length`` words starting at position ``at``."""
    return xxhash64(*[get("words", col("at") + n) for n in range(length)])


def _shingle_count(config: MatchConfig) -> Column:
    """Return the number of shingles in an item or window of ``size`` words."""
    return greatest(col("size") - (config.shingle_words - 1), lit(1))


def _build_item_shingles(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return a row per benchmark shingle: ``item``, ``size``, ``at``, ``shingle``, ``weight``."""
    items = _tokenize(benchmark.select("item_id", "text").distinct(), "item_id")
    items = items.withColumn("size", size("words")).filter(
        col("size") >= config.min_words
    )
    shingles = items.withColumn(
        "at", explode(sequence(lit(0), _shingle_count(config) - 1))
    ).select(
        col("key").alias("item"),
        "size",
        "at",
        _shingle_hash(config.shingle_words).alias("shingle"),
    )
    weight = F.round(_FULL_WEIGHT / (1 + log(count_distinct("item")))).cast("long")
    return join_lookup(
        shingles, shingles.groupBy("shingle").agg(weight.alias("weight")), ["shingle"]
    )


def _find_shingle_hits(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find each document position (``at``) that matches a benchmark shingle, per item ``size``."""
    vocabulary = materialize(
        items.select("size", "shingle", "weight").distinct(), "vocabulary"
    )
    distinct_lengths = collect_set(least("size", lit(config.shingle_words)))
    lengths = vocabulary.agg(distinct_lengths).first()[0] or [config.shingle_words]

    last_start = size("words") - min(lengths)
    positions = explode(when(last_start >= 0, sequence(lit(0), last_start))).alias("at")
    first_hash, *other_hashes = map(_shingle_hash, lengths)
    shingle = explode(array(first_hash, *other_hashes)) if other_hashes else first_hash
    shingles = _tokenize(docs, "doc_id").select("*", positions)
    shingles = _apply_bloom_filter(
        shingles.select("key", "at", shingle.alias("shingle")), vocabulary
    )
    return join_lookup_table(shingles, vocabulary, ["shingle"]).distinct()


def _fingerprint_windows(hits: DataFrame, config: MatchConfig) -> DataFrame:
    """Compute the ``fingerprint`` of the window of ``size`` words that starts at each hit.

    Other windows can be skipped: advancing one to its first hit never lowers its similarity.
    Documents are split into window-sized buckets, and ``stretch`` is the bucket a window starts in.
    """
    # Frame bounds must be constants, so rescale positions to give all window sizes the same range.
    scale, span = 1 << 32, _shingle_count(config)
    hits = hits.withColumn("stretch", floor(col("at") / span))
    hits = hits.withColumn("place", col("stretch") * scale + col("at") % span)
    spec_prefix = (
        "PARTITION BY key, size ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND"
    )

    def sum_over_window(vote: str) -> str:
        sum_to_end = f"sum({vote}) OVER ({spec_prefix} {scale - 1} FOLLOWING)"
        return (
            f"{sum_to_end} - coalesce(sum({vote}) OVER ({spec_prefix} 1 PRECEDING), 0)"
        )

    return hits.select(
        "key", "size", "stretch", "at", _simhash(sum_over_window).alias("fingerprint")
    )


def _apply_bloom_filter(shingles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Prefilter shingles with a Bloom filter of the vocabulary, which has no false negatives.

    Its size is bounded, so the corpus isn't shuffled even if the vocabulary can't be broadcast.
    """
    word_index = pmod("shingle", lit(min(vocabulary.count() + 1, _SIEVE_WORDS)))
    mask = expr(
        " | ".join(f"shiftleft(1L, int(shingle >> {n} & 63))" for n in (46, 52, 58))
    )
    bloom_filter = vocabulary.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("sieve")
    )
    might_contain = (word_index == col("word")) & (
        mask.bitwiseAND(col("sieve")) == mask
    )
    return shingles.join(broadcast(bloom_filter), might_contain, "left_semi")


def _simhash(total: Callable[[str], str]) -> Column:
    """Build a SimHash, setting bits with a positive vote sum. ``total`` returns the sum's SQL."""
    votes = [total(f"weight * (2 * getbit(shingle, {n}) - 1)") for n in range(64)]
    bits = [f"shiftleft(bigint({vote} > 0), {n})" for n, vote in enumerate(votes)]
    # A balanced tree keeps the expression shallow enough for Spark to analyse in a few passes.
    while len(bits) > 1:
        bits = [f"({low} | {high})" for low, high in zip(bits[0::2], bits[1::2])]
    return expr(bits[0])


def _join_within_hamming_radius(
    fingerprints: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Join each window fingerprint to every ``item`` of the same size within ``radius`` bits.

    Such a pair differs by at most ``radius // _NUM_BLOCKS`` bits in at least one block, so each
    block of an item is indexed under all values within that distance.
    """
    block_values = range(1 << _BLOCK_BITS)
    blocks = [
        shiftright("fingerprint", n * _BLOCK_BITS).bitwiseAND(block_values[-1])
        for n in range(_NUM_BLOCKS)
    ]
    blocks = posexplode(array(*blocks)).alias("block", "bits")
    flip_masks = [
        mask for mask in block_values if mask.bit_count() <= radius // _NUM_BLOCKS
    ]
    index = (
        items.select(
            "item", "size", col("fingerprint").alias("item_fingerprint"), blocks
        )
        .withColumn("flip", explode(lit(flip_masks)))
        .withColumn("bits", col("bits").bitwiseXOR(col("flip")))
    )
    return (
        join_lookup(
            fingerprints.select("size", "fingerprint", blocks),
            index,
            ["size", "block", "bits"],
        )
        .filter(
            bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint"))) <= radius
        )
        .select("size", "fingerprint", "item")
        .distinct()
    )


def _score_candidates(
    candidates: DataFrame, hits: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Compute the ``similarity`` of each candidate window to its ``item``.

    A hit covers some of the item's words in every window that contains it. Each word's weight is
    added where those windows begin and subtracted where they end, so a running sum scores them all.
    """
    group_cols = ["key", "item", "stretch"]
    position = col("at")
    bucket = floor(position / _shingle_count(config))
    bucketed_hits = hits.drop("weight").withColumn(
        "stretch", explode(array(bucket - 1, bucket))
    )
    candidate_buckets = candidates.select(*group_cols, "size").distinct()
    coverage = join_lookup(bucketed_hits, candidate_buckets, ["key", "size", "stretch"])
    coverage = join_lookup(
        coverage, _get_covered_words(items, config), ["item", "shingle"]
    )

    previous = lag("at").over(Window.partitionBy(*group_cols, "word").orderBy("at"))
    coverage = coverage.withColumn(
        "from", greatest(position - _shingle_count(config), previous) + 1
    )
    deltas = "stack(2, `from`, weight, at + 1, -weight) AS (at, change)"
    events = union_by_name(
        coverage.selectExpr(*group_cols, "whole", deltas),
        candidates.select(*group_cols, "at"),
    )
    running_window = Window.partitionBy(*group_cols).orderBy("at")
    similarity = F.sum("change").over(running_window) / F.max("whole").over(
        running_window
    )
    return events.withColumn("similarity", similarity).filter("change IS NULL")


def _get_covered_words(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each ``word`` a shingle covers, its ``weight`` and the item's total (``whole``).

    A word takes the minimum weight of the shingles that contain it. Words with the same set of
    shingles, as in repeated phrases, are merged into one word with their summed weight.
    """
    last_word = least(col("at") + config.shingle_words, "size") - 1
    return (
        items.withColumn("word", explode(sequence("at", last_word)))
        .repartition("item")
        .groupBy("item", "word")
        .agg(
            sort_array(collect_set("shingle")).alias("shingles"),
            F.min("weight").alias("own"),
        )
        .groupBy("item", "shingles")
        .agg(F.min("word").alias("word"), F.sum("own").alias("weight"))
        .withColumn("whole", F.sum("weight").over(Window.partitionBy("item")))
        .select("item", "word", "weight", "whole", explode("shingles").alias("shingle"))
    )
