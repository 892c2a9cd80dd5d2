"""Find repeated substrings in a bounded group of strings by merging Burrows-Wheeler transforms.

Strings are assigned to shards round-robin, and suffixes are only sorted within a shard. The shards'
transforms are merged by refining their *interleave*, the order in which rows are taken from them
(Holt and McMillan, 2014). Rows with the same prefix so far form a *block*; each pass splits blocks
by the block IDs of later suffixes, which are located from the transforms alone. Rows are already
sorted within a shard, so a pass only merges. The stride doubles, so 400 bytes take nine passes. The
block IDs also give the longest common prefix (LCP) of adjacent rows (Egidi and Manzini, 2017).
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from tankbook.llm.batches import indices_within_runs, lengths_to_offsets
from tankbook.shipping import register_module_by_value

register_module_by_value(__name__)

# A position and at least two ranks are packed into one 64-bit sort key.
_KEY_BITS = 63
MAX_SHARD_SYMBOLS = 1 << (_KEY_BITS // 3 - 1)

_END_MARKER = 0

# Start and end offsets of the range to search in each string.
SearchRanges = tuple[np.ndarray, np.ndarray]


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and start position of each suffix of a shard, in sorted order."""

    symbols: np.ndarray
    positions: np.ndarray


def transform(strings: Sequence[bytes]) -> BurrowsWheelerTransform:
    """Compute a shard's BWT. Symbols are bytes plus one; each string gets a unique end marker."""
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8) + np.uint16(1)
    symbols[lengths_to_offsets([len(string) + 1 for string in strings])[1:] - 1] = (
        _END_MARKER
    )
    if len(symbols) > MAX_SHARD_SYMBOLS:
        raise ValueError("These strings are too long for one shard.")

    # Prefix doubling, restricted to rows that are still tied (Larsson and Sadakane, 2007).
    rank = _initial_block_ids(symbols)
    suffix_array = np.arange(len(symbols))
    stride = 1
    tied = suffix_array.copy()
    bits = max(len(symbols), int(rank.max())).bit_length()
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes]
        for step in range(1, _KEY_BITS // bits - 1):
            keys = keys << bits | rank.take(suffixes + step * stride, mode="clip")
        keys = np.sort(keys << bits | suffixes)
        stride = stride * (_KEY_BITS // bits - 1)
        suffix_array[tied] = suffixes = keys & (1 << bits) - 1
        keys >>= bits
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
    return BurrowsWheelerTransform(symbols[suffix_array - 1], suffix_array)


def merge(
    transforms: Sequence[np.ndarray], depth: int, min_lcp: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave transforms until their rows are sorted by at least the first ``depth`` symbols.

    Rows are indexed across all transforms. Returns the indices in merged order, and the LCP length
    of each row with the next, capped at ``depth``. Lengths below ``min_lcp`` may be reported as 0.
    """
    # Sorting a transform gives each row's first symbol and the row of the next suffix.
    offsets = lengths_to_offsets([len(symbols) for symbols in transforms])
    successor = np.concatenate(
        [s.argsort(kind="stable") + n for s, n in zip(transforms, offsets)]
    )
    block = _initial_block_ids(np.concatenate(transforms)[successor])

    passes, bound = [], int(block.max()) + 1
    while not passes or 1 << len(passes) < depth:
        passes.append((block, successor))
        block = block * bound + block.take(successor)
        successor = successor.take(successor)
        bound = bound**2
        # Compact the block IDs only if the next pass would overflow, or on the last pass.
        if bound**2 >> _KEY_BITS or 1 << len(passes) >= depth:
            # The IDs form one ascending run per shard, so the stable sort only has to merge.
            interleave = block.argsort(kind="stable")
            block[interleave] = run_ids = _assign_run_ids(block.take(interleave))
            bound = int(run_ids[-1]) + 1

    lcp = np.where(run_ids[1:] == run_ids[:-1], depth, 0)
    coarse_blocks = passes[: min_lcp.bit_length()][-1][0].take(interleave)
    boundaries = np.flatnonzero((coarse_blocks[1:] == coarse_blocks[:-1]) & (lcp == 0))
    a = interleave[boundaries]
    b = interleave[boundaries + 1]
    matched = np.zeros(len(boundaries), int)
    for level, (block, successor) in reversed(list(enumerate(passes))):
        same_block = np.flatnonzero(block[a] == block[b])
        a[same_block], b[same_block] = (
            successor[a[same_block]],
            successor[b[same_block]],
        )
        matched[same_block] += 1 << level
    lcp[boundaries] = np.minimum(matched, depth)
    return interleave, lcp


def find_repeated_spans(
    strings: Sequence[bytes],
    copy_counts: Sequence[int],
    ranges: Mapping[int, SearchRanges],
    num_shards: int = 4,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the string index, start and end of each run of repeated windows, per window length.

    ``ranges`` maps each length to the range to search in each string. Only windows within that
    range count, and offsets are relative to its start. ``copy_counts`` gives the number of
    identical strings that each one represents. A single merge is reused for all lengths.
    """
    string_ids = [
        np.arange(start, len(strings), num_shards)
        for start in range(min(num_shards, len(strings)))
    ]
    transforms = [transform([strings[n] for n in ids]) for ids in string_ids]
    interleave, lcp = merge(
        [shard.symbols for shard in transforms], max(ranges), min(ranges)
    )

    string_ids = np.concatenate(string_ids)
    offsets = lengths_to_offsets([len(strings[n]) + 1 for n in string_ids])
    shard_offsets = lengths_to_offsets([len(shard.positions) for shard in transforms])
    positions = np.concatenate(
        [shard.positions + n for shard, n in zip(transforms, shard_offsets)]
    )
    merged_row = np.empty_like(positions)
    merged_row[positions[interleave]] = np.arange(len(positions))

    for length, (starts, ends) in ranges.items():
        origins = offsets[:-1] + starts[string_ids]
        counts = np.maximum((ends - starts)[string_ids] - length + 1, 0)
        windows = np.repeat(origins, counts) + indices_within_runs(counts)
        intervals = lengths_to_offsets(lcp < length)[merged_row[windows]]
        occurrences = np.bincount(
            intervals, np.repeat(np.asarray(copy_counts)[string_ids], counts)
        )
        is_repeated = np.zeros(len(positions), bool)
        is_repeated[windows] = occurrences[intervals] > 1

        boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False))
        run_starts = boundaries[0::2]
        run_ends = boundaries[1::2]
        idx = offsets.searchsorted(run_starts, "right") - 1
        yield string_ids[idx], run_starts - origins[idx], run_ends - origins[
            idx
        ] + length - 1


def _initial_block_ids(symbols: np.ndarray) -> np.ndarray:
    """Assign block IDs in symbol order, with a unique ID for each end marker."""
    ends = np.flatnonzero(symbols == _END_MARKER)
    blocks = symbols.astype(np.int64) + len(ends)
    blocks[ends] = np.arange(len(ends))
    return blocks


def _assign_run_ids(sorted_values: np.ndarray) -> np.ndarray:
    run_ids = np.zeros(len(sorted_values), np.int64)
    run_ids[1:] = sorted_values[1:] != sorted_values[:-1]
    return run_ids.cumsum(out=run_ids)
