"""Filter out documents whose text statistics are outliers for their language and source.

Two base rules are applied first. The remaining documents are represented by six transformed
statistics, and are rejected if their Mahalanobis distance from their group's robust estimate is too
large. Length is deliberately excluded, since a long text is not necessarily low quality. Only
native Spark expressions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    sqrt,
    struct,
    when,
)

from tankbook.llm import robust_fit
from tankbook.llm.corpus import join_lookup_table, row_key, exclude_keys
from tankbook.llm.text_statistics import compute_text_statistics
from tankbook.partitioning import join_lookup
from tankbook.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Reference group levels at which an estimate can be fitted, most specific first.
SCOPES = ("source", "language", "corpus")

# Maps each statistic to a floor on its spread. Square roots stabilize the variance of proportions.
# The floors prevent a single symbol from making a text an outlier when most texts have none, and
# adding 10 to the line count does the same for one duplicate line in a three-line text.
STATISTICS = {
    "ln(word_chars / n_words)": 0.12,
    "sqrt(n_symbols / word_chars)": 0.05,
    "sqrt(n_capitals / word_chars)": 0.08,
    "sqrt(n_dup_lines / (n_lines + 10))": 0.13,
    "sqrt(n_repeat_words / n_words)": 0.13,
    "sqrt(n_stutters / n_words)": 0.1,
}


def evaluate_quality(
    docs: DataFrame,
    confidence: float = 0.9999,
    support: float = 0.75,
    min_group: int = 30,
) -> DataFrame:
    """Return the text statistics, ``base_failed``, ``distance`` and ``kept`` for each input row.

    ``base_failed`` flags texts with too few words, including null and empty texts, or with too
    many repeated words. Other texts are kept if their squared Mahalanobis distance is at most the
    chi-squared quantile for ``confidence``.

    Estimates are fitted on all distinct texts that pass the base rules, so duplicates cannot bias
    them. A language and source pair with fewer than ``min_group`` such texts falls back to its
    language, then to the whole corpus. If the corpus is also too small, only the base rules apply
    and ``distance`` is null. ``judged_by`` records the level: one of ``SCOPES``, or ``base rules``.

    A null language or source is treated as a regular value. Duplicate rows get identical results,
    extra columns are ignored, and empty input returns no rows. All sliding windows of a text are
    held in memory at once, which takes about ten times its size.
    """
    stats = compute_text_statistics(
        docs, key=_document_key(docs), origin=struct("lang", "source")
    )
    stats = materialize(stats, "counts").withColumn("base_failed", _fails_base_rules())
    feature_vector = when(~col("base_failed"), array(*map(expr, STATISTICS)))
    stats = stats.withColumn("point", feature_vector)

    valid_texts = (
        stats.filter("NOT base_failed")
        .select("origin", "key.content", "point")
        .distinct()
    )
    valid_texts = materialize(valid_texts.drop("content"), "texts")
    reference_groups = materialize(
        _select_reference_groups(valid_texts, min_group), "groups"
    )
    samples = valid_texts.select(_enclosing_groups(), "point")
    samples = join_lookup_table(
        samples, reference_groups.select("group"), ["group"], "left_semi"
    )
    estimates = robust_fit.fit(
        materialize(samples, "members"), [*STATISTICS.values()], support
    )

    stats_with_group = join_lookup_table(stats, reference_groups, ["origin"], "left")
    scored = robust_fit.with_squared_distance(
        stats_with_group, estimates, len(STATISTICS), "left"
    )
    threshold = robust_fit.chi_squared_quantile(confidence, len(STATISTICS))
    is_inlier = coalesce(col("squared_distance") <= threshold, lit(True))
    scope = when(isnotnull("squared_distance"), lit([*SCOPES])[col("group.width")])
    return scored.select(
        col("key.id").alias("doc_id"),
        *stats.drop("origin", "point").columns,
        sqrt("squared_distance").alias("distance"),
        (is_inlier & ~col("base_failed")).alias("kept"),
        coalesce(scope, lit("base rules")).alias("judged_by"),
    )


def drop_low_quality(docs: DataFrame, **settings) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    rejected_keys = evaluate_quality(docs, **settings).filter("NOT kept").select("key")
    return exclude_keys(
        docs, _document_key(docs), materialize(rejected_keys, "rejected")
    )


def _document_key(docs: DataFrame) -> Column:
    return row_key(docs, "doc_id", "text", "lang", "source")


def _fails_base_rules() -> Column:
    word_count = col("n_words")
    return (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )


def _enclosing_groups() -> Column:
    """Explode into one row per scope: language and source, then language, then corpus."""
    lang = col("origin.lang")
    source = col("origin.source")
    wildcard = lit(None)
    scopes = [(lang, source), (lang, wildcard), (wildcard, wildcard)]
    groups = [
        struct(
            lit(level).alias("width"), scope[0].alias("lang"), scope[1].alias("source")
        )
        for level, scope in enumerate(scopes)
    ]
    return explode(array(*groups)).alias("group")


def _select_reference_groups(texts: DataFrame, min_group: int) -> DataFrame:
    """Select the most specific group with at least ``min_group`` texts per language and source."""
    origin_counts = (
        texts.groupBy("origin").count().select("origin", "count", _enclosing_groups())
    )
    eligible_groups = (
        origin_counts.groupBy("group")
        .agg(F.sum("count").alias("n"))
        .filter(col("n") >= min_group)
    )
    candidates = join_lookup(origin_counts, eligible_groups, ["group"], "left_semi")
    return candidates.groupBy("origin").agg(F.min("group").alias("group"))
