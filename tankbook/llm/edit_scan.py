"""Find word pairs at edit distance 1 in a sorted list, using banded dynamic programming.

Each word is compared with those after it. The edit matrix has a row per character of the other
word, in which only three cells, the diagonal and its neighbours, can be below 2. Adjacent words
reuse the rows of their common prefix. Once a row has no cell below 2, all words with that prefix
are pruned.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise, product
from os.path import commonprefix

from tankbook.shipping import register_module_by_value

register_module_by_value(__name__)

Band = tuple[int, int, int]

_DISTANCE_CAP = 2
_FIRST_ROW = (_DISTANCE_CAP, 0, 1)


def _next_row(row: Band, *matches: bool) -> Band | None:
    """Return the next row given a match flag per column, or None if all cells reach the cap."""
    left = min(row[0] + (not matches[0]), row[1] + 1, _DISTANCE_CAP)
    middle = min(row[1] + (not matches[1]), row[2] + 1, left + 1, _DISTANCE_CAP)
    right = min(row[2] + (not matches[2]), middle + 1, _DISTANCE_CAP)
    return (left, middle, right) if min(left, middle, right) < _DISTANCE_CAP else None


_TRANSITIONS = {
    args: _next_row(*args)
    for args in product(
        product(range(_DISTANCE_CAP + 1), repeat=3), *[(False, True)] * 3
    )
}


def find_one_edit_pairs(words: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Yield index pairs ``i < j`` whose words differ by one insertion, deletion or substitution.

    The words must be distinct and sorted.
    """
    lcp = [0, *(len(commonprefix(pair)) for pair in pairwise(words)), 0]
    next_smaller = _next_smaller_indices(lcp)
    for i, word in enumerate(words):
        columns = (None, *word, None, None, None)
        rows = [_FIRST_ROW]
        j = i + 1
        while j < len(words):
            del rows[lcp[j] + 1 :]
            candidate, row = words[j], rows[-1]
            for depth in range(len(rows) - 1, len(candidate)):
                char, (a, b, c) = candidate[depth], columns[depth : depth + 3]
                if (row := _TRANSITIONS[row, char == a, char == b, char == c]) is None:
                    break
                rows.append(row)

            length_diff = len(word) - len(candidate)
            if row and abs(length_diff) <= 1 and row[1 + length_diff] < _DISTANCE_CAP:
                yield i, j
            j += 1
            while row is None and lcp[j] >= len(rows):
                j = next_smaller[j]


def _next_smaller_indices(values: Sequence[int]) -> list[int]:
    """Return the index of the next smaller value for each element, or ``len(values)`` if none."""
    next_smaller = [len(values)] * len(values)
    stack = []
    for i, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            next_smaller[stack.pop()] = i
        stack.append(i)
    return next_smaller
