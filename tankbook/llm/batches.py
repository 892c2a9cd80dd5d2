"""Helpers for splitting Arrow batches by size and for zero-copy access to their buffers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tankbook.shipping import register_module_by_value

register_module_by_value(__name__)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its value offsets."""
    is_large_type = pa.types.is_large_binary(values.type) or pa.types.is_large_string(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64 if is_large_type else np.int32)
    offsets = offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``to_bytes_and_offsets`` for data of any dtype. Offsets are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def indices_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` in ``column``. An oversized row is yielded alone."""
    for batch in batches:
        offsets = to_bytes_and_offsets(batch[column])[1]
        start = 0
        while start < len(batch):
            stop = max(
                start + 1, offsets.searchsorted(offsets[start] + max_bytes, "right") - 1
            )
            yield batch.slice(start, stop - start)
            start = stop
