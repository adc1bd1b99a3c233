"""Sort one bucket of sampled suffixes and find its equal windows."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from rentlens.llm import ragged


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows lexicographically (Bentley and Sedgewick, 1997).

    Each segment is partitioned three ways on one column, and only the partition equal to the pivot
    advances to the next column. Each step is vectorized across all unsorted segments.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        positions = ragged.concat_ranges(starts, sizes)
        segment_ids = np.repeat(np.arange(len(sizes)), sizes)
        pivots = keys[order[starts + rng.integers(sizes)], depths][segment_ids]
        values = keys[order[positions], depths[segment_ids]]
        partition_ids = 3 * segment_ids + (values >= pivots) + (values > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


class SuffixArray(NamedTuple):
    """The sort order of a set of strings, in which those with a common prefix are adjacent."""

    places: np.ndarray  # the rank of each string in sorted order
    common: (
        np.ndarray
    )  # for each rank, the longest common prefix (LCP) length with the previous one

    def prefix_names(self, length: int) -> np.ndarray:
        """Return ids that strings of at least `length` bytes share iff that prefix is equal."""
        return np.cumsum(self.common < length)[self.places]


def build_suffix_array(strings: Sequence[bytes]) -> SuffixArray:
    """Sort one or more strings, packing eight bytes into each sort key."""
    width = (max(map(len, strings)) // 8 + 1) * 8
    padded = b"".join(string.ljust(width, b"\0") for string in strings)
    rows = np.frombuffer(padded, np.uint8).reshape(-1, width)
    order = multikey_quicksort(rows.view(">u8").astype(np.uint64))
    rows = rows[order]
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    return SuffixArray(
        np.argsort(order), np.concatenate([[0], mismatches.argmax(axis=1)])
    )


def find_equal_windows(
    contexts: Sequence[bytes],
    leads: np.ndarray,
    min_shifts: np.ndarray,
    windows: Sequence[int],
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Compare the substrings of each length in `windows` whose suffixes start at the same shift.

    Suffix `i` starts at `contexts[i][leads[i]]`, and covers shifts of at least `min_shifts[i]`.
    Windows that start `shift` bytes before their suffixes are equal iff the suffixes share their
    first `window - shift` bytes and the reversed preceding texts share their first `shift` bytes.
    Yields each window length and shift, the indices of the contexts whose window is duplicated,
    and one representative index per distinct window.
    """
    context_leads = list(zip(contexts, leads.tolist(), strict=True))
    forward = build_suffix_array([context[lead:] for context, lead in context_leads])
    backward = build_suffix_array(
        [context[:lead][::-1] for context, lead in context_leads]
    )
    for window in windows:
        lower_bounds = np.maximum(
            min_shifts, leads + window - np.fromiter(map(len, contexts), np.int64)
        )
        for shift in range(leads.max() + 1):
            candidates = np.flatnonzero((lower_bounds <= shift) & (shift <= leads))
            window_ids = forward.prefix_names(
                window - shift
            ) << 32 | backward.prefix_names(shift)
            _, first_indices, inverse, counts = np.unique_all(window_ids[candidates])
            yield window, shift, candidates[counts[inverse] > 1], candidates[
                first_indices
            ]
