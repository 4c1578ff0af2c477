"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from itertools import groupby, pairwise

Match = tuple[int, int]


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Find the longest subsequence of matches that increases on both sides, using patience sorting.

    `matches` must already be sorted by left position.
    """
    tails, tail_indices, predecessors = [], [], []
    for index, (_, right) in enumerate(matches):
        pile = bisect_left(tails, right)
        predecessors.append(tail_indices[pile - 1] if pile else None)
        tails[pile : pile + 1], tail_indices[pile : pile + 1] = [right], [index]
    subsequence = []
    index = tail_indices[-1] if tail_indices else None
    while index is not None:
        subsequence.append(matches[index])
        index = predecessors[index]
    return subsequence[::-1]


def _occurrences(
    items: Sequence[Hashable], span: range
) -> dict[tuple[Hashable, int], int]:
    """Map ``(item, n)`` to the position of the item's nth occurrence in `span`, counting from 1."""
    counts, positions = Counter(), {}
    for pos in span:
        counts[items[pos]] += 1
        positions[items[pos], counts[items[pos]]] = pos
    return positions


def _find_anchors(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    left_span: range,
    right_span: range,
) -> list[Match]:
    """Match items that are unique on both sides. If there are none, match items by occurrence number."""
    left_index = _occurrences(left, left_span)
    right_index = _occurrences(right, right_span)
    shared = [key for key in left_index if key in right_index]
    unique = [
        key
        for key in shared
        if (key[0], 2) not in left_index and (key[0], 2) not in right_index
    ]
    return _longest_increasing_subsequence(
        [(left_index[key], right_index[key]) for key in unique or shared]
    )


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return the position pairs of matching items, increasing on both sides."""
    matches = []
    gaps = [((-1, -1), (len(left), len(right)))]
    while gaps:
        (i, j), (i_end, j_end) = gaps.pop()
        while i + 1 < i_end and j + 1 < j_end and left[i + 1] == right[j + 1]:
            i, j = i + 1, j + 1
            matches.append((i, j))
        while i + 1 < i_end and j + 1 < j_end and left[i_end - 1] == right[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        if (
            i + 1 < i_end
            and j + 1 < j_end
            and (
                anchors := _find_anchors(
                    left, right, range(i + 1, i_end), range(j + 1, j_end)
                )
            )
        ):
            matches += anchors
            gaps += pairwise([(i, j), *anchors, (i_end, j_end)])
    return sorted(matches)


def common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> Iterator[range]:
    """Yield the ranges of positions in `right` that align with a contiguous range of `left`."""
    for _, run in groupby(
        enumerate(align(left, right)),
        lambda item: (item[1][0] - item[0], item[1][1] - item[0]),
    ):
        positions = [pos for _, (_, pos) in run]
        yield range(positions[0], positions[-1] + 1)


def _moved_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable], aligned: list[range]
) -> Iterator[range]:
    """Yield the unaligned ranges of `right` that occur elsewhere in `left`, extending each from its rarest item."""
    counts = Counter(left)
    left_positions = {item: pos for pos, item in enumerate(left)}
    unmatched = {
        pos for pos, item in enumerate(right) if item in left_positions
    }.difference(*aligned)

    def can_extend(pos: int, shift: int) -> bool:
        return (
            pos in unmatched
            and 0 <= pos + shift < len(left)
            and left[pos + shift] == right[pos]
        )

    for anchor in sorted(unmatched, key=lambda pos: (counts[right[pos]], pos)):
        if anchor in unmatched:
            start, end, shift = (
                anchor,
                anchor + 1,
                left_positions[right[anchor]] - anchor,
            )
            while can_extend(start - 1, shift):
                start -= 1
            while can_extend(end, shift):
                end += 1
            unmatched.difference_update(range(start, end))
            yield range(start, end)


def duplicate_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[range]:
    """Return the `common_blocks`, followed by the moved or repeated blocks that a diff misses.

    Each position in `right` whose item occurs in `left` belongs to exactly one block.
    """
    aligned = list(common_blocks(left, right))
    return [*aligned, *_moved_blocks(left, right, aligned)]
