"""Hierarchical index of 64-bit fingerprints for Hamming-distance similarity joins.

Based on Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries over
MapReduce", 2015. Adjacent fingerprints in Gray code order share many bits. Each internal node
stores the bits common to its subtree, so all pairs between two subtrees can be pruned once those
bits alone exceed the distance threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from beaconlake.llm.batches import positions_in_runs

FAN_OUT = 2
PAIRS_PER_BATCH = 1 << 16


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit fingerprint in reflected Gray code order."""
    ranks = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class _Level(NamedTuple):
    """One tree level. All fingerprints under node i match `pattern[i]` on the bits in `mask[i]`."""

    mask: np.ndarray
    pattern: np.ndarray
    child_bounds: np.ndarray | None


class _NodePairs(NamedTuple):
    """Node pairs at one level, with the bits compared so far and the partial Hamming distances."""

    left: np.ndarray
    right: np.ndarray
    compared: np.ndarray
    differences: np.ndarray

    def pick(self, selector: np.ndarray | slice) -> "_NodePairs":
        return _NodePairs(*(values[selector] for values in self))


class GrayIndex:
    """Fingerprint index with one tree per cell. The ids in `cells` must be contiguous from 0."""

    def __init__(self, fingerprints: np.ndarray, cells: np.ndarray):
        self.fingerprints = fingerprints[np.lexsort((gray_rank(fingerprints), cells))]
        ones, zeros = self.fingerprints, ~self.fingerprints
        self._levels = [_Level(ones | zeros, ones, None)]
        positions = positions_in_runs(np.bincount(cells))
        while positions.any():
            starts = np.flatnonzero(positions % FAN_OUT == 0)
            ones, zeros = (
                np.bitwise_and.reduceat(bits, starts) for bits in (ones, zeros)
            )
            self._levels.append(
                _Level(ones | zeros, ones, np.append(starts, len(positions)))
            )
            positions = positions[starts] // FAN_OUT

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of same-cell `fingerprints` index pairs within `max_distance`."""
        roots = np.arange(len(self._levels[-1].mask))
        zeros = np.zeros(len(roots), np.uint64)
        stack = [(len(self._levels) - 1, _NodePairs(roots, roots, zeros, zeros))]
        while stack:
            height, pairs = stack.pop()
            pairs = self._compare(height, pairs)
            pairs = pairs.pick(pairs.differences <= max_distance)
            if height == 0:
                is_distinct = pairs.left != pairs.right
                yield pairs.left[is_distinct], pairs.right[is_distinct]
                continue
            child_pairs = self._descend(height, pairs)
            for start in range(0, len(child_pairs.left), PAIRS_PER_BATCH):
                stack.append(
                    (
                        height - 1,
                        child_pairs.pick(slice(start, start + PAIRS_PER_BATCH)),
                    )
                )

    def _compare(self, height: int, pairs: _NodePairs) -> _NodePairs:
        """Update the partial distances using bits fixed in both nodes and not yet compared."""
        mask, pattern, _ = self._levels[height]
        fixed_bits = mask[pairs.left] & mask[pairs.right]
        differing_bits = (
            (pattern[pairs.left] ^ pattern[pairs.right]) & fixed_bits & ~pairs.compared
        )
        distances = pairs.differences + np.bitwise_count(differing_bits)
        return _NodePairs(pairs.left, pairs.right, fixed_bits, distances)

    def _descend(self, height: int, pairs: _NodePairs) -> _NodePairs:
        bounds = self._levels[height].child_bounds
        parent_index, combination = np.divmod(
            np.arange(len(pairs.left) * FAN_OUT**2), FAN_OUT**2
        )
        parents = pairs.pick(parent_index)
        left = bounds[parents.left] + combination // FAN_OUT
        right = bounds[parents.right] + combination % FAN_OUT
        in_bounds = (left < bounds[parents.left + 1]) & (
            right < bounds[parents.right + 1]
        )
        return parents._replace(left=left, right=right).pick(
            in_bounds & (left <= right)
        )
