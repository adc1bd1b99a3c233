"""Cosine similarity search within a tile or between two tiles, pruning on leading dimensions."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

_BLOCK_ROWS = 512
_STAGES = 4


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows by a power of two so squaring cannot overflow. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows must be non-zero."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_stage_matrices(
    rotated: np.ndarray, start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build two matrices whose product tightens cosine upper bounds using dimensions `start:end`.

    The update adds the dot product over those dimensions and the product of the remaining suffix
    norms, then subtracts the previous stage's product of suffix norms.
    """
    suffix_norms = np.linalg.norm(rotated[:, end:], axis=1)
    prev_norms = (
        np.linalg.norm(rotated[:, start:], axis=1) if start else np.zeros(len(rotated))
    )
    left = np.column_stack([rotated[:, start:end], suffix_norms, prev_norms]).astype(
        np.float32
    )
    return left, np.column_stack([left[:, :-1], -left[:, -1]])


class RotatedVectors:
    """Vectors and their normalized projections onto principal axes, split into pruning stages."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray):
        self.vectors = rescale_vectors(vectors)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        rotated = (self.vectors / self.norms[:, None]) @ axes
        boundaries = np.unique(np.arange(_STAGES) * len(axes) // _STAGES)
        self.stages = [
            _build_stage_matrices(rotated, start, end)
            for start, end in pairwise(boundaries)
        ]
        # Bounds accumulate in float32, so allow twice the worst-case rounding error.
        self.slack = 2 * (len(axes) + 5 * _STAGES) * float(np.finfo(np.float32).eps)

    def contenders(
        self, a: np.ndarray, b: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Prune row indices `a` and `b` to candidates for pairs `a < b` that meet the threshold.

        The dot product over the remaining dimensions is at most the product of their norms
        (Cauchy-Schwarz). A row can be pruned once this bound rules out all its pairs, and the loop
        exits early if no rows remain. False positives are possible, but false negatives are not.
        """
        bounds = np.float32(0)
        if a.max() >= b.min():
            bounds = np.where(a[:, None] < b, bounds, np.float32(-np.inf))
        for left, right in self.stages:
            delta = left[a] @ right[b].T
            bounds = np.add(delta, bounds, out=delta)
            is_candidate = bounds >= threshold - self.slack
            mask_a = is_candidate.any(axis=1)
            mask_b = is_candidate.any(axis=0)
            # Prune only if it at least halves the matrix; copying costs more than a few extra rows.
            if 2 * mask_a.sum() * mask_b.sum() <= bounds.size:
                a = a[mask_a]
                b = b[mask_b]
                bounds = bounds[mask_a][:, mask_b]
            if not len(a):
                break
        return a, b

    def similar_pairs(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of index pairs `a < b` from `left` and `right` that meet the threshold."""
        for left_block in np.split(left, range(_BLOCK_ROWS, len(left), _BLOCK_ROWS)):
            eligible = right[right > left_block.min(initial=len(self.vectors))]
            for start in range(0, len(eligible), _BLOCK_ROWS):
                a, b = self.contenders(
                    left_block, eligible[start : start + _BLOCK_ROWS], threshold
                )
                if not len(a):
                    continue
                cosines = self.vectors[a] @ self.vectors[b].T
                cosines /= np.outer(self.norms[a], self.norms[b])
                i, j = np.nonzero((cosines >= threshold) & (a[:, None] < b))
                yield a[i], b[j]
