"""Length-limited canonical Huffman coding, vectorized over batches of id sequences.

Each sequence is byte-aligned, with codes written most significant bit first. Its *checkpoints* are
the bit offsets of every ``block``-th id, so blocks can be decoded in parallel or individually.
"""

import numpy as np

from tankbook.llm.batches import indices_within_runs, lengths_to_offsets
from tankbook.shipping import register_module_by_value

register_module_by_value(__name__)

# A code plus its bit offset within the first byte must fit in the decoder's 32-bit window.
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_length`` bits from id counts; 0 for unused ids.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_length:
        raise ValueError(
            f"{len(used_ids)} ids can't be given codes of at most {max_length} bits."
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count].astype(np.int64)

    leaf_masks, packages = [], leaves[:0]
    for _ in range(max_length):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(leaves) - 2, len(leaves))
    for is_leaf in reversed(leaf_masks):
        n_selected_leaves = is_leaf[:n_selected].sum()
        lengths[ids_by_count[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class CanonicalHuffmanCode:
    """Canonical Huffman code built from code lengths, with codes ordered by length and then id."""

    def __init__(self, lengths: np.ndarray, block_size: int):
        self.lengths = lengths.astype(np.uint8)
        self.block = block_size
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        sorted_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        # Each code fills every decoding table entry whose index has that code as a prefix.
        entry_counts = 1 << (self._width - lengths[sorted_ids].astype(np.int64))
        self._table = np.repeat(
            (sorted_ids << 8 | self.lengths[sorted_ids]).astype(np.uint32), entry_counts
        )
        first_entry = np.zeros(len(lengths), np.uint64)
        first_entry[sorted_ids] = lengths_to_offsets(entry_counts)[:-1]
        self._top_aligned = first_entry << (64 - self._width)

    def block_counts(self, counts: np.ndarray) -> np.ndarray:
        return -(-counts // self.block)

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode sequences delimited by ``offsets``; return bytes, byte offsets and checkpoints."""
        counts = np.diff(offsets)
        n_blocks = self.block_counts(np.diff(offsets))
        bit_offsets = lengths_to_offsets(self.lengths[ids])
        seq_starts = np.repeat(offsets[:-1], n_blocks)
        checkpoints = (
            bit_offsets[seq_starts + indices_within_runs(n_blocks) * self.block]
            - bit_offsets[seq_starts]
        )
        byte_offsets = lengths_to_offsets(-(-np.diff(bit_offsets[offsets]) // 8))
        bit_offsets = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - bit_offsets[offsets[:-1]], counts
        )

        # Pack codes that start in the same 32-bit word together; they may overflow into the next.
        word_indices = bit_offsets >> 5
        group_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
        packed = np.add.reduceat(
            self._top_aligned[ids] >> (bit_offsets & 31).view(np.uint64), group_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices[group_starts]] = packed >> 32
        words[word_indices[group_starts] + 1] |= packed.astype(np.uint32)
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            checkpoints,
        )

    def decode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        checkpoints: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Decode sequences into one flat id array, given the ids per sequence in ``counts``."""
        n_blocks = self.block_counts(counts)
        bit_offsets = np.repeat(8 * offsets[:-1], n_blocks) + checkpoints
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )

        entries = np.empty((self.block, len(bit_offsets)), np.uint32)
        for entry in entries:
            lookahead = windows.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            self._table.take(lookahead >> (32 - self._width), mode="clip", out=entry)
            bit_offsets += entry & 0xFF
        remaining = (
            np.repeat(counts, n_blocks) - indices_within_runs(n_blocks) * self.block
        )
        return entries.T[np.arange(self.block) < remaining[:, None]] >> 8
