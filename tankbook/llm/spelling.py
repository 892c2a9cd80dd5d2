"""Group rare spelling variants under much more frequent words at edit distance 1.

The vocabulary is partitioned into sorted buckets that ``edit_scan`` searches one at a time. An edit
falls in one half of the longer word, so words one edit apart share a prefix (``head``) or a suffix
(``tail``). Each bucket holds the remaining substring (``core``) of the words that share one. Their
cores are also one edit apart, so oversized buckets are split recursively in the same way. No pair
is missed, and bucket size is bounded by the configured limit or the alphabet size.
"""

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from tankbook.frames import union_by_name
from tankbook.llm.corpus import join_lookup_table
from tankbook.llm.edit_scan import find_one_edit_pairs
from tankbook.partitioning import join_lookup, repartition_evenly
from tankbook.shipping import register_module_by_value
from tankbook.sources.scratch import materialize

register_module_by_value(__name__)

LETTER_PATTERN = r"[A-Za-z\u00C0-\u00FF]"

# Every core in a bucket is ``span`` or ``span - 1`` code points long.
_BUCKET_KEY_COLUMNS = ["span", "head", "tail"]
_PAIRS_PER_BATCH = 10_000

# Emit two rows per core: one moves its first half to the head, the other its second half to the tail.
_SPLIT_CORE_SQL = """stack(2,
    back, head || left(core, front), tail, substr(core, front + 1),
    front, head, right(core, back) || tail, left(core, length(core) - back)
) AS (span, head, tail, core)"""


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A to Z are lowercased. Null and empty texts yield no words, duplicate rows are not
    deduplicated, and other columns are ignored. All words of a text are held in memory at once,
    which takes a few times the size of the text.
    """
    matches = regexp_extract_all("text", lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0)
    words = docs.select("doc_id", explode(matches).alias("word"))
    return words.withColumn("word", translate("word", ascii_uppercase, ascii_lowercase))


def build_vocabulary(
    words: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return each distinct ``word`` meeting ``min_length`` and ``min_count``, with its count ``n``."""
    counts = (
        words.groupBy("word").agg(count("*").alias("n")).filter(col("n") >= min_count)
    )
    return materialize(counts, "vocabulary").filter(length("word") >= min_length)


def find_one_edit_word_pairs(
    vocabulary: DataFrame, max_bucket_size: int = 20_000
) -> DataFrame:
    """Return each pair ``word < other`` at edit distance 1, with counts ``n`` and ``other_n``.

    ``vocabulary`` must be a materialized table with one row per word. ``max_bucket_size`` doesn't
    affect the result.
    """
    buckets = repartition_evenly(
        _build_candidate_buckets(vocabulary, max_bucket_size), *_BUCKET_KEY_COLUMNS
    )
    buckets = buckets.sortWithinPartitions(*_BUCKET_KEY_COLUMNS, "core").select(
        *_BUCKET_KEY_COLUMNS, "core", "n"
    )
    # Deduplicate, since a doubled letter in the middle of a word can be deleted from either half.
    return buckets.mapInArrow(
        _scan, "word string, n long, other string, other_n long"
    ).distinct()


def group_variants(
    vocabulary: DataFrame, dominance_ratio: int = 5, max_bucket_size: int = 20_000
) -> DataFrame:
    """Map each word of a materialized vocabulary to its canonical spelling.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. ``n_near`` counts the
    neighbours at edit distance 1. The most frequent one (ties go to the first in code point order)
    is the word's ``form`` if it is at least ``dominance_ratio`` times as frequent; otherwise
    ``form`` and its count ``form_n`` are null. ``root`` is found by following forms transitively,
    and may be the word itself. An empty vocabulary returns no rows.
    """
    if dominance_ratio <= 1:
        raise ValueError("The dominance must be above 1, or forms could be circular.")
    neighbours = find_one_edit_word_pairs(vocabulary, max_bucket_size)
    neighbours = neighbours.selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, other, n)"
    )
    best = F.min(struct((-col("n")).alias("rarity"), "other")).alias("best")
    neighbours = neighbours.groupBy("word").agg(count("*").alias("n_near"), best)

    best_n = -col("best.rarity")
    is_dominant = best_n >= dominance_ratio * col("n")
    forms = vocabulary.select("word", "n").join(neighbours, "word", "left")
    forms = forms.select(
        "word",
        when(is_dominant, col("best.other")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(is_dominant, best_n).alias("form_n"),
    )
    forms = materialize(forms, "forms")
    with_roots = forms.join(_resolve_roots(forms), "word", "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "word"))
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def _build_candidate_buckets(vocabulary: DataFrame, max_bucket_size: int) -> DataFrame:
    """Assign each word's ``core`` to the buckets for the word's length and its length plus one."""
    spans = explode(array(length("word"), length("word") + 1)).alias("span")
    entries = vocabulary.select(spans, col("word").alias("core"), "n")
    entries = entries.withColumns({"head": lit(""), "tail": lit("")})
    final_buckets = [entries.filter("span < 2")]
    entries = entries.filter("span >= 2")
    while True:
        halves = entries.selectExpr(
            "*", "span >> 1 AS front", "(span + 1) >> 1 AS back"
        )
        entries = halves.selectExpr("n", _SPLIT_CORE_SQL)
        bucket_sizes = entries.filter("span >= 2").groupBy(*_BUCKET_KEY_COLUMNS).count()
        oversized = materialize(
            bucket_sizes.filter(col("count") > max_bucket_size).drop("count"), "crowded"
        )
        if oversized.isEmpty():
            return union_by_name(*final_buckets, entries)
        final_buckets.append(
            join_lookup_table(entries, oversized, _BUCKET_KEY_COLUMNS, "left_anti")
        )
        entries = materialize(
            join_lookup_table(entries, oversized, _BUCKET_KEY_COLUMNS, "left_semi"),
            "entries",
        )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_pairs() -> Iterator[tuple[str, int, str, int]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (_, head, tail), bucket_rows in groupby(rows, itemgetter(0, 1, 2)):
            *_, cores, counts = zip(*bucket_rows)
            for i, j in find_one_edit_pairs(cores):
                pair = sorted((head + cores[idx] + tail, counts[idx]) for idx in (i, j))
                yield *pair[0], *pair[1]

    pairs = iter_pairs()
    while pair_batch := list(islice(pairs, _PAIRS_PER_BATCH)):
        yield pa.record_batch(
            list(zip(*pair_batch)), names=["word", "n", "other", "other_n"]
        )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer jumping, doubling the hops each pass."""
    links = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_links = links.selectExpr("word AS root", "root AS further")
        hops = materialize(join_lookup(links, next_links, ["root"], "left"), "hops")
        links = hops.selectExpr("word", "coalesce(further, root) AS root")
        if hops.filter("further IS NOT NULL").isEmpty():
            return links
