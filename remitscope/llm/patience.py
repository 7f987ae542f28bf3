"""Patience diff: align two sequences on the items that occur exactly once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence


def find_common_blocks(
    old: Sequence[Hashable], new: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return the matching blocks in order, as ``(old_start, new_start, length)`` tuples."""
    blocks: list[tuple[int, int, int]] = []
    for i, j in sorted(_find_matches(old, new)):
        if blocks and i - blocks[-1][0] == j - blocks[-1][1] == blocks[-1][2]:
            blocks[-1] = (*blocks[-1][:2], blocks[-1][2] + 1)
        else:
            blocks.append((i, j, 1))
    return blocks


def _find_matches(
    old: Sequence[Hashable], new: Sequence[Hashable]
) -> list[tuple[int, int]]:
    matches, gaps = [], [(0, len(old), 0, len(new))]
    while gaps:
        i, old_end, j, new_end = gaps.pop()
        while i < old_end and j < new_end and old[i] == new[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < old_end and j < new_end and old[old_end - 1] == new[new_end - 1]:
            old_end, new_end = old_end - 1, new_end - 1
            matches.append((old_end, new_end))
        if i == old_end or j == new_end:
            continue
        anchors = _longest_increasing_subsequence(
            _find_anchors(
                _positions_by_item(old, i, old_end), _positions_by_item(new, j, new_end)
            )
        )
        matches += anchors
        for next_i, next_j in [*anchors, (old_end, new_end)] if anchors else []:
            gaps.append((i, next_i, j, next_j))
            i, j = next_i + 1, next_j + 1
    return matches


def _positions_by_item(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, list[int]]:
    positions: dict[Hashable, list[int]] = {}
    for position in range(start, end):
        positions.setdefault(items[position], []).append(position)
    return positions


def _find_anchors(
    old: dict[Hashable, list[int]], new: dict[Hashable, list[int]]
) -> list[tuple[int, int]]:
    """Return the position pairs of items that are unique on both sides.

    If there are none, fall back to pairing the occurrences of every shared item in order.
    """
    shared = [(old[item], positions) for item, positions in new.items() if item in old]
    unique = [(left, right) for left, right in shared if len(left) == len(right) == 1]
    return sorted(pair for left, right in unique or shared for pair in zip(left, right))


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple | None] = [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]
