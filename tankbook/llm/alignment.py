"""Align two sequences of line hashes by their longest common subsequence (LCS)."""

from collections.abc import Sequence

import numpy as np

from tankbook.shipping import register_module_by_value

register_module_by_value(__name__)


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    common_values = set(left).intersection(right)
    indices = [i for i, value in enumerate(left) if value in common_values]
    right = [value for value in right if value in common_values]
    return [indices[i] for i in _hirschberg_align([left[i] for i in indices], right)]


def _hirschberg_align(a: list[int], b: list[int]) -> Sequence[int]:
    """Return the LCS indices in ``a`` using Hirschberg's linear-space algorithm (1975)."""
    if a == b:
        return range(len(a))
    if len(a) <= 1 or not b:
        return [0] if a and a[0] in b else []
    mid = len(a) // 2
    split = np.argmax(
        _compute_lcs_lengths(a[:mid], b)
        + _compute_lcs_lengths(a[: mid - 1 : -1], b[::-1])[::-1]
    )
    return [
        *_hirschberg_align(a[:mid], b[:split]),
        *(mid + i for i in _hirschberg_align(a[mid:], b[split:])),
    ]


def _compute_lcs_lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Return the LCS length between ``a`` and each prefix of ``b``."""
    b_values = np.array(b)
    row = np.zeros(len(b) + 1, np.int32)
    for value in a:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (b_values == value))
        )
    return row
