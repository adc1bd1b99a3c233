"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Match = tuple[int, int]


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Find the longest subsequence whose second index also increases, using patience sorting."""
    pile_tops, chains = [], []
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        chains[pile : pile + 1] = [(match, chains[pile - 1] if pile else None)]
    longest, node = [], chains[-1] if chains else None
    while node:
        match, node = node
        longest.append(match)
    return longest[::-1]


def _find_anchors(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Return increasing matches of items unique on both sides, falling back to the least frequent.

    The n-th occurrence of a repeated item on one side is matched with the n-th on the other.
    """
    counts_a, counts_b = Counter(a), Counter(b)
    freqs = {
        item: max(count, counts_b[item])
        for item, count in counts_a.items()
        if item in counts_b
    }
    min_freq = min(freqs.values(), default=0)
    positions = {item: [] for item, count in freqs.items() if count == min_freq}
    for j in reversed(range(len(b))):
        if b[j] in positions:
            positions[b[j]].append(j)
    candidates = [
        (i, positions[item].pop()) for i, item in enumerate(a) if positions.get(item)
    ]
    return _longest_increasing_subsequence(candidates)


def align(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Return index pairs `(i, j)` with `a[i] == b[j]`, increasing in both indices.

    Matches the common prefix and suffix, then the anchors between them, and repeats the process on
    the gaps between anchors.
    """
    matches, gaps = [], [(0, 0, len(a), len(b))]
    while gaps:
        i, j, i_end, j_end = gaps.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        if (
            i < i_end
            and j < j_end
            and (relative_anchors := _find_anchors(a[i:i_end], b[j:j_end]))
        ):
            anchors = [(i + x, j + y) for x, y in relative_anchors]
            matches += anchors
            for (x, y), next_anchor in pairwise(
                [(i - 1, j - 1), *anchors, (i_end, j_end)]
            ):
                gaps.append((x + 1, y + 1, *next_anchor))
    return sorted(matches)
