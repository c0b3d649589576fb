"""Pivot-permutation index, which finds similar vectors by the overlap of their nearest pivots.

Based on Amato and Savino, "Approximate similarity search in metric spaces using inverted files",
2008, and Tellez et al., "Succinct nearest neighbor search", 2011.
"""

import math
from dataclasses import dataclass

import numpy as np

# Limit per-task memory to 64 MB for the pivots of one dimensionality and 16 MB for their scores.
MAX_PIVOT_COMPONENTS = 1 << 23
SCORES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class PivotIndex:
    """Index in which a vector's signature is its `described` nearest pivots, nearest first.

    Each vector is added to the posting lists of its first `posted` pivots. Two vectors in the same
    list are candidates if their signatures share at least `min_shared` pivots. The defaults give
    about 99% recall at a cosine similarity of 0.95, and higher recall for closer pairs.

    Pivots are seeded random directions, so recall depends only on the angle between vectors. Pivots
    sampled from the data would concentrate in a large near-duplicate cluster and give its members
    different signatures.
    """

    described: int = 16
    posted: int = 5
    min_shared: int = 4
    seed: int = 0

    def __post_init__(self):
        if not (
            1 <= self.posted <= self.described
            and 2 <= self.min_shared <= self.described
        ):
            raise ValueError(
                "posted must be from 1, and min_shared from 2, up to described"
            )

    @property
    def probes(self) -> int:
        """Prefix length within which two candidates' sorted pivot ids must overlap.

        The pivot of their posting list is excluded from the prefix.
        """
        return self.described - self.min_shared + 1

    def pivots(self, dimensions: int, vector_count: int) -> np.ndarray:
        """Generate unit-vector pivots, choosing a count that balances signature and comparison cost.

        The count is capped in low dimensions, where pivots would otherwise be closer together than
        near duplicates are.
        """
        max_pivots = min(4 * dimensions**2, MAX_PIVOT_COMPONENTS // dimensions)
        num_pivots = max(self.described, min(8 * math.isqrt(vector_count), max_pivots))
        return normalize_rows(
            np.random.default_rng(self.seed).standard_normal((num_pivots, dimensions))
        )

    def describe(self, vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return each vector's signature: the ids of its nearest pivots, nearest first."""
        signatures = []
        batch_size = SCORES_PER_BATCH // len(pivots)
        for start in range(0, len(vectors), batch_size):
            distances = -normalize_rows(vectors[start : start + batch_size]) @ pivots.T
            nearest = np.argpartition(distances, self.described - 1)[
                :, : self.described
            ]
            order = np.argsort(
                np.take_along_axis(distances, nearest, axis=1), kind="stable"
            )
            signatures.append(np.take_along_axis(nearest, order, axis=1))
        return np.vstack(signatures)

    def candidates(self, left: np.ndarray, right: np.ndarray, pivot: int) -> np.ndarray:
        """Return a mask of the signature pairs to verify in the posting list of `pivot`.

        A pair that appears in several lists is verified only in the one with the lowest pivot id.
        """
        is_first_shared_list = are_disjoint_below(
            pivot, left[:, : self.posted], right[:, : self.posted]
        )
        return (
            _count_shared_pivots(left, right) >= self.min_shared
        ) & is_first_shared_list


def are_disjoint_below(
    upper_bound: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the (left, right) row pairs that share no value below `upper_bound`."""
    return _count_shared_pivots(np.where(left < upper_bound, left, -1), right) == 0


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the shared pivots of each (left, right) row pair using an inverted index of `right`."""
    pivots, pivot_indices = np.unique(np.vstack([left, right]), return_inverse=True)
    membership = np.zeros((len(pivots), len(right)), np.uint8)
    membership[pivot_indices[len(left) :], np.arange(len(right))[:, None]] = 1
    return sum(membership[column] for column in pivot_indices[: len(left)].T)
