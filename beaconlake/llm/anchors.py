"""Select n-gram fingerprints (anchors) so that identical word windows get the same anchor.

A window's anchor is the minimum hash of its n-grams (Schleimer et al., "Winnowing", 2003).
Adjacent windows usually select the same n-gram, so there are far fewer anchors than windows.
"""

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from beaconlake.llm.batches import positions_in_runs, run_starts

# 2^64 divided by the golden ratio, an odd multiplier that mixes well.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Run-length encoded anchors.

    In block `block[i]`, the `windows[i]` windows starting at `offset[i]` share `anchor[i]`.
    """

    block: np.ndarray
    offset: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def find_anchor_runs(
    blocks: Sequence[Sequence[bytes]], window_size: int, ngram_size: int
) -> AnchorRuns:
    """Group each block's sliding windows into runs that share an anchor.

    Every block must have at least `window_size` words. The windows in a block's first run for an
    anchor are all distinct, because each contains that n-gram at a different offset.
    """
    lengths = np.array([len(words) for words in blocks])
    window_counts = lengths - window_size + 1
    block_ids = np.repeat(np.arange(len(blocks)), window_counts)
    offsets = positions_in_runs(window_counts)
    window_starts = (np.cumsum(lengths) - lengths)[block_ids] + offsets

    hashes = _phrase_hashes(blocks, ngram_size)
    min_hash_offsets = sliding_window_view(hashes, window_size - ngram_size + 1).argmin(
        axis=1
    )
    anchor_idx = window_starts + min_hash_offsets[window_starts]
    starts = np.flatnonzero(run_starts(anchor_idx))
    # Periodic text selects the same n-gram repeatedly; merge all its runs after the first.
    is_new = run_starts(block_ids[starts], hashes[anchor_idx[starts]])
    starts = starts[is_new | np.roll(is_new, 1)]
    run_lengths = np.diff(starts, append=len(block_ids))
    return AnchorRuns(
        block_ids[starts], offsets[starts], run_lengths, hashes[anchor_idx[starts]]
    )


def _phrase_hashes(blocks: Sequence[Sequence[bytes]], ngram_size: int) -> np.ndarray:
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(blocks)), np.uint64
    )
    hashes = np.zeros(len(word_hashes) - ngram_size + 1, np.uint64)
    for shift in range(ngram_size):
        hashes += word_hashes[shift : shift + len(hashes)]
        hashes *= _MULTIPLIER
    return hashes.view(np.int64)
