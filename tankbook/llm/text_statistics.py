"""Per-document text statistics, computed with row-level Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tankbook.llm.corpus import WORD_PATTERN, text_or_empty, split_words

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5


def compute_text_statistics(docs: DataFrame, **passthrough: Column) -> DataFrame:
    """Return the ``passthrough`` columns and counts over each full text (0 if null or blank).

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points
    - ``n_symbols`` and ``n_capitals``: symbols and uppercase letters
    - ``n_lines`` and ``n_dup_lines``: lines with a word, and those that duplicate an earlier line
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text
    - ``n_stutters``: words that equal the preceding word
    """
    text = text_or_empty()
    words = col("words")
    lines = col("lines")
    parsed = docs.select(
        *[value.alias(name) for name, value in passthrough.items()],
        split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": col("n_symbols"),
        "n_capitals": col("n_capitals"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stutters": size(
            F.filter(words, lambda word, idx: word == get(words, idx - 1))
        ),
    }
    return parsed.select(
        *passthrough, *[n.cast("long").alias(name) for name, n in counts.items()]
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no repeats, so window strings are only built when a duplicate hash is found.
    """
    n_windows = size(words) - (REPEAT_WINDOW - 1)
    windows = transform(
        sequence(lit(1), n_windows),
        lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)),
    )

    def count_exact(windows: Column) -> Column:
        indexed = transform(
            windows, lambda w, idx: struct(w.alias("words"), idx.alias("start"))
        )
        starts = _evaluate_once(sort_array(indexed), _duplicate_window_starts)
        return _evaluate_once(starts, _count_covered_words)

    hashes = transform(
        sequence(lit(0), n_windows - 1),
        lambda start: F.hash(
            *[words[start + offset] for offset in range(REPEAT_WINDOW)]
        ),
    )
    has_duplicate_hash = when(n_windows > 1, size(array_distinct(hashes)) < n_windows)
    return when(has_duplicate_hash, count_exact(windows)).otherwise(0)


def _duplicate_window_starts(ordered: Column) -> Column:
    def is_duplicate(window: Column, idx: Column) -> Column:
        previous = get(ordered, idx - 1)
        following = get(ordered, idx + 1)
        return (window["words"] == previous["words"]) | (
            window["words"] == following["words"]
        )

    return sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_non_overlapping(start: Column, idx: Column) -> Column:
        return least(get(starts, idx + 1) - start, lit(REPEAT_WINDOW))

    return aggregate(
        transform(starts, count_non_overlapping), lit(0), lambda total, n: total + n
    )


def _evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of at every reference in ``func``."""
    return transform(array(value), func)[0]
