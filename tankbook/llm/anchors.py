"""Split texts into overlapping segments so that identical windows always share a grouping key.

A window's *anchor* is its minimizer (Roberts et al., 2004): the smallest hash among its
fixed-length substrings. It depends only on the window's bytes, and adjacent windows usually share
it. A *segment* covers a run of windows with the same anchor. Each window belongs to exactly one
segment.

Windows of at most half the length can be segmented in the same pass. A run of these short windows
is merged into the enclosing longer segment with the same anchor, if any, as that segment's *inner*
range. Short windows outside the inner range belong to other segments.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tankbook.llm.batches import (
    split_batches_by_bytes,
    indices_within_runs,
    to_bytes_and_offsets,
)
from tankbook.shipping import register_module_by_value

register_module_by_value(__name__)

# 64-bit golden ratio multiplier (Fibonacci hashing), which mixes the input into the high bits.
_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_CHUNK = 1 << 15
_BATCH_BYTES = 1 << 20
_COLUMNS = ("start", "length", "anchor", "inner_start", "inner_end", "sightings")


def split_into_segments(
    texts: DataFrame, window_sizes: Sequence[int], anchor_length: int
) -> DataFrame:
    """Split rows of ``key``, ``bytes`` and ``copies`` into one row per segment.

    The output includes ``key``, ``start``, ``length``, ``anchor`` and ``sightings``, an occurrence
    count that exceeds 1 if the text has duplicates or the anchor recurs within it. A window can
    only be a duplicate if the sum of ``sightings`` for its anchor exceeds 1.
    """
    size_args = window_sizes, anchor_length

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "bytes", _BATCH_BYTES):
            data, offsets = to_bytes_and_offsets(batch["bytes"])
            chunk_columns = [
                _compute_segment_columns(
                    data[start : start + _WINDOWS_PER_CHUNK + max(window_sizes) - 1],
                    start,
                    offsets,
                    *size_args,
                )
                for start in range(
                    0, len(data) - min(window_sizes) + 1, _WINDOWS_PER_CHUNK
                )
            ]
            if chunk_columns:
                columns = dict(zip(_COLUMNS, map(np.concatenate, zip(*chunk_columns))))
                row_indices = offsets.searchsorted(columns["start"], "right") - 1
                columns["start"] -= offsets[row_indices]
                columns["sightings"] *= batch["copies"].to_numpy()[row_indices]
                yield pa.record_batch(
                    {"key": batch["key"].take(row_indices), **columns}
                )

    schema = texts.select("key").schema
    for name in _COLUMNS:
        schema.add(name, "long")
    return texts.select("key", "bytes", "copies").mapInArrow(segment_batches, schema)


def _compute_segment_columns(
    chunk: np.ndarray,
    chunk_start: int,
    offsets: np.ndarray,
    window_sizes: Sequence[int],
    anchor_length: int,
) -> tuple:
    """Compute segment columns for the chunk at ``chunk_start``. ``offsets`` are text boundaries."""
    hashes = chunk * np.uint64(_HASH_BASE)
    for step in _doubling_steps(anchor_length):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_BASE, step, 1 << 64)) + hashes[step:]
        )
    minimizers = hashes = hashes.view(np.int64)

    runs, span = [], 1
    for window_size in sorted(
        window_size for window_size in window_sizes if window_size <= len(chunk)
    ):
        for step in _doubling_steps(window_size - anchor_length + 1, span):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        starts, counts = _find_anchor_runs(
            minimizers[:_WINDOWS_PER_CHUNK], offsets - chunk_start, window_size, span
        )
        runs.append(np.stack([counts + (window_size - 1), starts, minimizers[starts]]))
    runs = np.concatenate(runs, axis=1)
    lengths, starts, anchors = runs[:, np.lexsort((-runs[0], *runs[1:]))]

    ends = starts + lengths
    is_long = lengths >= 2 * min(window_sizes)
    inner_ranges = np.stack([starts, np.where(is_long, starts, ends)])
    outer_indices = np.flatnonzero(
        (anchors[1:] == anchors[:-1]) & (ends[1:] <= ends[:-1])
    )
    inner_ranges[:, outer_indices] = inner_ranges[:, outer_indices + 1]
    segments = np.delete(
        [chunk_start + starts, lengths, anchors, *(inner_ranges - starts)],
        outer_indices + 1,
        axis=1,
    )

    # Prefilter before sorting: a hash can only equal an anchor if their low 16 bits match.
    is_anchor_suffix = np.zeros(1 << 16, bool)
    is_anchor_suffix[anchors.astype(np.uint16)] = True
    candidates = np.sort(hashes[is_anchor_suffix.take(hashes.astype(np.uint16))])
    return *segments, candidates.searchsorted(
        segments[2], "right"
    ) - candidates.searchsorted(segments[2])


def _find_anchor_runs(
    anchors: np.ndarray, offsets: np.ndarray, window_size: int, max_run_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and window count of each run of windows sharing an anchor within a text."""
    is_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
    boundaries = np.concatenate([offsets, offsets - (window_size - 1)])
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
    starts = np.flatnonzero(is_start)
    in_bounds = starts + window_size <= offsets[offsets.searchsorted(starts, "right")]
    starts, counts = starts[in_bounds], np.diff(starts, append=len(anchors))[in_bounds]

    # Only periodic text produces runs over max_run_length. Split them to bound the segment size.
    segments_per_run = -(-counts // max_run_length)
    split_offsets = indices_within_runs(segments_per_run) * max_run_length
    return np.repeat(starts, segments_per_run) + split_offsets, np.minimum(
        np.repeat(counts, segments_per_run) - split_offsets, max_run_length
    )


def _doubling_steps(length: int, span: int = 1) -> Iterator[int]:
    """Yield the shifts that extend ``span`` to ``length``, at most doubling it at each step."""
    while span < length:
        step = min(span, length - span)
        span += step
        yield step
