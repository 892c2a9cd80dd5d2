"""Remove every passage of a minimum byte length that occurs more than once in a corpus.

A corpus has too many suffixes for a single Burrows-Wheeler transform, so ``anchors`` splits it into
segments such that identical windows have the same anchor. Segments whose anchor occurs only once
contain no repeats and are not shuffled. The rest are deduplicated and partitioned by anchor, then
``bwt`` merges their transforms and extracts the repeated spans. Hashes are only used for
partitioning; equality is determined by comparing bytes.

A passage shared by many documents creates hot anchors with too many segments for one task. Those
segments are split recursively with longer anchors, up to the window length, at which point each
anchor has one distinct segment. This bounds the size of every group without skipping any window.

Shorter repeats can also be reported, using the same merged transforms.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    inline,
    length,
    lit,
    make_valid_utf8,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tankbook.frames import union_by_name
from tankbook.llm import bwt
from tankbook.llm.anchors import split_into_segments
from tankbook.llm.batches import split_batches_by_bytes
from tankbook.llm.corpus import (
    broadcast_if_small,
    row_key,
    shuffles_released,
    text_or_empty,
)
from tankbook.partitioning import join_lookup, repartition_evenly
from tankbook.schemas import columns
from tankbook.shipping import register_module_by_value
from tankbook.sources.scratch import materialize, short_lived_folder

register_module_by_value(__name__)

_MAX_WINDOW_BYTES = 1 << 15
_MERGE_BATCH_SIZE = 1 << 13
_BATCH_BYTES = 4 << 20
_INNER_RANGE_COLUMNS = ["inner_start", "inner_end"]
_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64()}
_RESULT_SCHEMA = pa.schema(
    {
        "kept": pa.binary(),
        "spans": pa.list_(pa.struct(_SPAN_FIELDS)),
        "reported": pa.list_(pa.struct(_SPAN_FIELDS | {"n_words": pa.int64()})),
    }
)


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    max_group_bytes: int = 1 << 19,
    reported_bytes: int | None = None,
) -> DataFrame:
    """Return ``key``, the ``kept`` bytes, ``spans`` and ``reported`` per document with repeats.

    A byte of the UTF-8 text is removed if it lies in a window of ``min_bytes`` that also occurs
    elsewhere, in the same document or another. All occurrences are removed, including the first.
    ``spans`` lists the maximal removed ranges as ``start`` and exclusive ``end``. ``reported``
    lists the ranges, with ``n_words``, that a threshold of ``reported_bytes`` would remove, without
    removing them. ``reported_bytes`` must be at most half of ``min_bytes``.

    Null, empty and short texts produce no rows, nor does empty input. Duplicate rows count as
    repeats of each other and are returned once. Extra columns are ignored. A text takes about four
    times its size in memory. ``max_group_bytes`` limits the total size of an anchor's distinct
    segments and does not affect the result.
    """
    if (
        not 1 <= min_bytes <= _MAX_WINDOW_BYTES
        or max_group_bytes > bwt.MAX_SHARD_SYMBOLS
    ):
        raise ValueError("The passage length or the group size is out of range.")
    if reported_bytes is not None and not 1 <= reported_bytes <= min_bytes / 2:
        raise ValueError(
            "Reported repeats can be at most half as long as removed ones."
        )
    windows = [reported_bytes, min_bytes] if reported_bytes else [min_bytes]
    texts = docs.select(
        row_key(docs).alias("key"),
        text_or_empty().cast("binary").alias("bytes"),
        lit(1).cast("long").alias("copies"),
    )
    with shuffles_released(docs.sparkSession):
        candidates, spans = _search_repeated_spans(
            texts, windows, -(-windows[0] // 4), max_group_bytes
        )

    def collect_sorted_spans(window: int) -> Column:
        span = when(col("window") == window, struct("start", "end"))
        return sort_array(collect_set(span))

    spans = spans.groupBy("key")
    spans = spans.agg(
        collect_sorted_spans(min_bytes).alias("spans"),
        collect_sorted_spans(windows[0]).alias("reported"),
    )
    texts_with_spans = (
        candidates.select("key", "bytes").join(spans, "key").dropDuplicates(["key"])
    )
    output_schema = columns(
        texts.select("key").schema, from_arrow_schema(_RESULT_SCHEMA)
    )
    return texts_with_spans.mapInArrow(_remove_spans, output_schema)


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove repeats from ``text``, preserving all rows and columns.

    A partially removed multi-byte character is replaced with U+FFFD.
    """
    repeats = materialize(find_repeats(docs, min_bytes), "repeats")
    cleaned_text = coalesce(
        make_valid_utf8(repeats["kept"].cast("string")), docs["text"]
    )
    joined = docs.join(repeats, row_key(docs) == repeats["key"], "left")
    return joined.select(
        *[
            cleaned_text.alias(name) if name == "text" else docs[f"`{name}`"]
            for name in docs.columns
        ]
    )


def _search_repeated_spans(
    texts: DataFrame, windows: list[int], anchor_length: int, max_group_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate texts and their possibly overlapping repeated spans per ``window``."""
    candidates = _find_candidate_texts(texts, windows, anchor_length)
    segment_bytes = substring(
        "bytes", (col("start") + 1).cast("int"), col("length").cast("int")
    )
    hash_input = concat(
        concat_ws(" ", *_INNER_RANGE_COLUMNS, lit("")).cast("binary"), "bytes"
    )
    digest = substring(unhex(sha2(hash_input, 256)), 1, 16)
    segments = candidates.select("*", inline("pieces")).withColumn(
        "bytes", segment_bytes
    )
    distinct_segments = segments.groupBy("anchor", "bytes", *_INNER_RANGE_COLUMNS).agg(
        F.sum("copies").alias("copies")
    )
    distinct_segments = materialize(
        distinct_segments.withColumn("key", digest), "pieces"
    )

    span_dfs = []
    if anchor_length < windows[-1]:
        group_sizes = distinct_segments.groupBy("anchor").agg(
            F.sum(length("bytes")).alias("size")
        )
        hot_anchors = materialize(
            group_sizes.where(col("size") > max_group_bytes), "crowded"
        )
        if not hot_anchors.isEmpty():
            hot_anchors = broadcast_if_small(hot_anchors)
            hot_segments = distinct_segments.join(
                hot_anchors, "anchor", "left_semi"
            ).drop("anchor")
            hot_segments = materialize(hot_segments, "pieces")
            distinct_segments = distinct_segments.join(
                hot_anchors, "anchor", "left_anti"
            )
            inner_bytes = expr(
                "substring(bytes, int(inner_start) + 1, int(inner_end - inner_start))"
            )
            for window, search_bytes in zip(windows, [inner_bytes, col("bytes")]):
                intermediate_length = window - window // 12
                next_anchor_length = (
                    intermediate_length
                    if intermediate_length > anchor_length
                    else window
                )
                search_texts = hot_segments.select(
                    "key", search_bytes.alias("bytes"), "copies"
                )
                span_dfs.append(
                    _search_repeated_spans(
                        search_texts, [window], next_anchor_length, max_group_bytes
                    )[1]
                )
    span_dfs.append(
        materialize(_merge_anchor_groups(distinct_segments, windows), "spans")
    )

    # Spans that start less than one window apart overlap, so they can be merged.
    segment_spans = union_by_name(*span_dfs).withColumn(
        "stretch", expr("start div window")
    )
    segment_spans = segment_spans.groupBy(
        col("key").alias("piece"), "window", "stretch"
    )
    segment_spans = segment_spans.agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    occurrences = segments.withColumn("piece", digest)
    occurrences = occurrences.selectExpr(
        "key", "piece", "start AS origin", "inner_start"
    )
    offset_expr = f"origin + if(window = {windows[0]}, inner_start, 0)"
    shifted_bounds = [f"{offset_expr} + {bound} AS {bound}" for bound in _SPAN_FIELDS]
    return candidates, join_lookup(occurrences, segment_spans, ["piece"]).selectExpr(
        "key", "window", *shifted_bounds
    )


def _find_candidate_texts(
    texts: DataFrame, windows: list[int], anchor_length: int
) -> DataFrame:
    """Return the texts that have a repeated anchor, with the matching segments in ``pieces``."""
    segment_set = collect_set(
        struct("start", "length", "anchor", *_INNER_RANGE_COLUMNS)
    ).alias("pieces")
    with short_lived_folder(texts.sparkSession, "anchors") as scratch:
        segments = materialize(
            split_into_segments(texts, windows, anchor_length), "cuts", scratch
        )
        repeated_anchors = (
            segments.groupBy("anchor").agg(F.sum("sightings").alias("n")).where("n > 1")
        )
        candidate_segments = segments.join(
            materialize(repeated_anchors, "shared", scratch), "anchor", "left_semi"
        )
        candidate_segments = materialize(
            candidate_segments.groupBy("key").agg(segment_set), "wanted"
        )
    return materialize(texts.join(candidate_segments.hint("merge"), "key"), "suspects")


def _merge_anchor_groups(segments: DataFrame, windows: list[int]) -> DataFrame:
    """Find repeated spans in segments, with one BWT merge per batch of complete anchor groups."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_anchor_groups(batches):
            _, keys, strings, *inner_ranges, copy_counts = zip(*rows)
            full_ranges = np.array([[0] * len(strings), [*map(len, strings)]])
            ranges_by_window = dict(zip(windows, [np.array(inner_ranges), full_ranges]))
            if min(copy_counts) > 1:
                repeated_spans = starmap(_full_range_spans, ranges_by_window.items())
            else:
                repeated_spans = bwt.find_repeated_spans(
                    strings, copy_counts, ranges_by_window
                )
            for window, (segment_indices, *bounds) in zip(windows, repeated_spans):
                arrays = [
                    pa.array(keys).take(segment_indices),
                    np.full(len(segment_indices), window),
                    *bounds,
                ]
                yield pa.record_batch(arrays, names=["key", "window", *_SPAN_FIELDS])

    partitioned = repartition_evenly(
        segments.select("anchor", "key", "bytes", *_INNER_RANGE_COLUMNS, "copies"),
        "anchor",
    )
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        search_partition, "key binary, window long, start long, end long"
    )


def _batch_anchor_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Yield batches of complete anchor groups.

    Groups in which every segment is duplicated need no merge, so they are batched separately.
    """
    batches = split_batches_by_bytes(batches, "bytes", _BATCH_BYTES)
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    buffers = defaultdict(list)
    buffer_sizes = Counter()
    for _, group_rows in groupby(rows, itemgetter(0)):
        group = list(group_rows)
        all_duplicated = all(copy_count > 1 for *_, copy_count in group)
        buffers[all_duplicated] += group
        buffer_sizes[all_duplicated] += sum(len(row[2]) for row in group)
        if buffer_sizes[all_duplicated] >= _MERGE_BATCH_SIZE:
            del buffer_sizes[all_duplicated]
            yield buffers.pop(all_duplicated)
    yield from buffers.values()


def _full_range_spans(window: int, parts: bwt.SearchRanges) -> tuple[np.ndarray, ...]:
    lengths = parts[1] - parts[0]
    segment_indices = np.flatnonzero(lengths >= window)
    return segment_indices, np.zeros_like(segment_indices), lengths[segment_indices]


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove ``spans`` from each text and count the words in its ``reported`` spans."""

    def process_text(text: bytes, spans: pa.Scalar, reported: pa.Scalar) -> tuple:
        starts, ends = _merge_spans(spans)
        remaining_text = b"".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )
        reported_spans = [
            (start, end, len(text[start:end].split()))
            for start, end in zip(*_merge_spans(reported))
        ]
        return remaining_text, list(zip(starts, ends)), reported_spans

    for batch in split_batches_by_bytes(batches, "bytes", _BATCH_BYTES):
        schema = _RESULT_SCHEMA.insert(0, batch.schema.field("key"))
        results = map(
            process_text, batch["bytes"].to_pylist(), batch["spans"], batch["reported"]
        )
        yield pa.record_batch([batch["key"], *zip(*results)], schema=schema)


def _merge_spans(spans: pa.Scalar) -> tuple[list[int], list[int]]:
    """Merge sorted spans that overlap or are adjacent, and return their start and end offsets."""
    if not len(spans):
        return [], []
    starts, ends = (column.to_numpy() for column in spans.values.flatten())
    ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return starts[[0, *(gaps + 1)]].tolist(), ends[[*gaps, -1]].tolist()
