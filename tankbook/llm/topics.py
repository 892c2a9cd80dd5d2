"""Learn topics for an unlabelled corpus using spherical k-means within each language.

Each text is represented as a set of hashed words (*terms*), weighted by inverse document frequency
(IDF) within its language. A topic's centroid is the normalised sum of its text vectors, and each
text is assigned to the topic with the highest cosine similarity (Dhillon and Modha, 2001).
Languages are clustered separately; otherwise the clusters would simply separate the languages.

Each iteration scans the terms of all texts but shuffles only counts per language and term.
Only native Spark expressions are used, and the result is independent of ids and partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tankbook.llm.corpus import text_or_empty
from tankbook.sources.scratch import materialize

# Match one Chinese or Japanese character (these scripts have no spaces), or three or more letters.
_TERM_PATTERN = r"[\u3040-\u9FFF]|\p{L}{3,}"
_TERM_COUNT = 4096
# Maximum number of topics to broadcast, across all languages (at most 64 MB).
_BROADCAST_TOPICS = 2048

# Three topics' weights are bit-packed into one integer, so one addition per term scores all three.
# Each topic's weights are scaled to sum to at most ``_MAX_SCORE``, so its bit field can't overflow.
_BIT_SHIFTS = (0, 21, 42)
_MAX_SCORE = (1 << 21) - 1


def extract_features() -> Column:
    """Return a struct of ``lang`` and the full text's distinct ``terms`` (empty for null text).

    All words of a text are held in memory at once, which takes about ten times the text's size.
    """
    words = regexp_extract_all(lower(text_or_empty()), lit(_TERM_PATTERN), 0)
    terms = transform(words, lambda word: F.hash(word).bitwiseAND(_TERM_COUNT - 1))
    return struct("lang", array_distinct(terms).alias("terms"))


class Topics:
    """Topic model with ``count`` topics per language, backed by materialized term weights."""

    def __init__(self, weights: DataFrame, num_topics: int):
        self.weights, self.count = weights, num_topics
        self._join = (
            "broadcast"
            if weights.count() * num_topics <= _BROADCAST_TOPICS
            else "merge"
        )

    @classmethod
    def learn(
        cls, features_df: DataFrame, num_topics: int = 8, iterations: int = 4
    ) -> "Topics":
        """Fit on all rows of a materialized table with ``features`` from ``extract_features``.

        Initial topics are assigned by hashing each text's terms. Duplicate rows each contribute,
        texts without terms are ignored, and an empty table produces no topics.
        """
        if min(num_topics, iterations) < 1:
            raise ValueError("It takes at least one topic and one round.")
        texts = features_df.select("features")
        assignments = texts.withColumn(
            "number", pmod(F.hash("features.terms"), num_topics)
        )
        for _ in range(iterations):
            topics = cls(
                materialize(_weights(assignments, num_topics), "topics"), num_topics
            )
            assignments = topics._with_nearest(texts)
        return topics

    def tag(self, docs: DataFrame, features: Column | None = None) -> DataFrame:
        """Add a ``topic`` label such as ``en/3``, replacing any existing column of that name.

        Ties resolve to the lowest topic number, so null texts, empty texts and unseen languages
        get topic 0. A null language is treated as its own language, with unprefixed labels.
        """
        features = extract_features() if features is None else features
        docs = docs.drop("topic")
        features_df = docs.select(struct("*").alias("row"), features.alias("features"))
        topic = concat_ws("/", "features.lang", "number").alias("topic")
        return (
            self._with_nearest(features_df)
            .select("row", topic)
            .select("row.*", "topic")
        )

    def _with_nearest(self, df: DataFrame) -> DataFrame:
        """Add ``number``, the index of the centroid nearest to each row's ``features``."""
        sum_expr = "aggregate(features.terms, 0L, (sum, term) -> sum + packed[term])"
        unpack_expr = ", ".join(
            f"shiftright(sum, {shift}) & {_MAX_SCORE}" for shift in _BIT_SHIFTS
        )
        scores_expr = f"flatten(transform(transform(weights, packed -> {sum_expr}), sum -> array({unpack_expr})))"
        best_expr = f"array_min(transform({scores_expr}, (score, at) -> struct(-score, at AS number)))"
        joined = df.join(
            self.weights.hint(self._join), _language_key() == col("language"), "left"
        )
        return joined.select(
            *df.columns, expr(f"coalesce({best_expr}.number, 0) AS number")
        )


def _language_key() -> Column:
    return xxhash64("features.lang", isnull("features.lang"))


def _weights(assignments: DataFrame, num_topics: int) -> DataFrame:
    """Compute ``weights`` per ``language``: each term's contribution to each topic's score."""
    term = explode("features.terms").alias("term")
    occurrences = assignments.select(_language_key().alias("language"), "number", term)
    topic_counts = array(
        *[count_if(col("number") == topic) for topic in range(num_topics)]
    )
    counts = occurrences.groupBy("language", "term").agg(
        count("*").alias("n"), topic_counts.alias("by")
    )
    term_stats = sort_array(collect_list(struct("term", "n", "by")))
    languages = counts.groupBy("language").agg(
        term_stats.alias("seen"), F.max("n").alias("most")
    )

    # Fill in missing terms with zero IDF so that the array can be indexed by term id.
    terms_expr = """flatten(transform(seen, (one, i) -> array_append(
        array_repeat(
            struct(0D AS rarity, one.by AS by), one.term - coalesce(get(seen, i - 1).term, -1) - 1
        ),
        struct(ln((most + 1) / one.n) AS rarity, one.by AS by))))"""
    norms_expr = f"""transform(sequence(0, {num_topics - 1}), topic ->
        sqrt(aggregate(terms, 0D, (total, one) -> total + pow(one.by[topic] * one.rarity, 2))))"""
    weights_expr = f"""transform({norms_expr}, (length, topic) -> transform(terms, one ->
        coalesce(try_divide(one.by[topic] * one.rarity * one.rarity, length), 0)))"""
    languages = languages.selectExpr("language", f"{terms_expr} AS terms")
    return _pack_weights(
        languages.selectExpr("language", f"{weights_expr} AS weights"), num_topics
    )


def _pack_weights(languages: DataFrame, num_topics: int) -> DataFrame:
    max_sum_expr = "array_max(transform(weights, own -> aggregate(own, 0D, (sum, one) -> sum + one)))"
    bit_fields_expr = " + ".join(
        f"shiftleft(coalesce(floor(scale * get(get(weights, first + {i}), term)), 0), {shift})"
        for i, shift in enumerate(_BIT_SHIFTS)
    )
    pack_expr = f"""transform(sequence(0, {num_topics - 1}, {len(_BIT_SHIFTS)}), first ->
        transform(sequence(0, {_TERM_COUNT - 1}), term -> {bit_fields_expr}))"""
    scaled = languages.withColumn("scale", _MAX_SCORE / expr(max_sum_expr))
    return scaled.selectExpr("language", f"{pack_expr} AS weights")
