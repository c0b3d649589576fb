"""Blended-spectrum presence kernel, which measures text similarity by shared character n-grams.

Based on Ionescu et al., "Can characters reveal your native language?", 2014. With S(x) the set of
n-grams of all lengths up to `MAX_NGRAM_LENGTH`, k(x, y) = |S(x) & S(y)| / sqrt(|S(x)| |S(y)|).
"""

from collections.abc import Sequence

import numpy as np

MAX_NGRAM_LENGTH = 4
# N-grams are hashed to this many bits, which bounds the spectrum size regardless of text length.
HASH_BITS = 18
CELLS_PER_BATCH = 1 << 21

# 2^32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)


def spectrum(text: str) -> np.ndarray:
    """Return the sorted, distinct hashes of all n-grams in the lowercased text."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    ngram_hashes = [code_points * _MULTIPLIER]
    for length in range(1, MAX_NGRAM_LENGTH):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] + code_points[length:]) * _MULTIPLIER
        )
    hashes = np.sort(np.concatenate(ngram_hashes) >> np.uint32(32 - HASH_BITS))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])].view(np.int32)


class Landmarks:
    """Reference texts for kernel evaluation, represented over the union of their n-grams."""

    def __init__(self, spectra: Sequence[np.ndarray]):
        self._spectra = spectra
        self.grams = np.unique(np.concatenate(spectra))

    def __len__(self) -> int:
        return len(self._spectra)

    def kernel(self, spectra: Sequence[np.ndarray] | None = None) -> np.ndarray:
        """Compute a row of kernel values per spectrum; `spectra` defaults to the landmarks."""
        spectra = self._spectra if spectra is None else spectra
        sizes = np.array([len(landmark) for landmark in self._spectra])
        landmark_ngrams = np.concatenate(self._spectra, dtype=np.intp)
        offsets = np.cumsum(sizes) - sizes
        overlaps = np.empty((len(spectra), len(self)))
        for row, ngrams in enumerate(spectra):
            is_present = np.zeros(1 << HASH_BITS, np.int32)
            is_present[ngrams] = 1
            overlaps[row] = np.add.reduceat(
                is_present[landmark_ngrams], offsets
            ) / np.sqrt(len(ngrams))
        return overlaps / np.sqrt(sizes)

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute weights for `grams` so that `presence_product` equals kernel @ `coefficients`."""
        weights = np.zeros((len(self.grams), coefficients.shape[1]))
        for landmark, row in zip(self._spectra, coefficients):
            weights[np.searchsorted(self.grams, landmark)] += row / np.sqrt(
                len(landmark)
            )
        return weights.astype(np.float32)


def presence_product(
    spectra: Sequence[np.ndarray], ngrams: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Multiply the spectra's L2-normalized presence vectors by `weights` (one row per n-gram)."""
    ngram_to_column = np.full(1 << HASH_BITS, len(ngrams))
    ngram_to_column[ngrams] = np.arange(len(ngrams))
    batch_size = CELLS_PER_BATCH // len(ngrams)
    products = []
    for start in range(0, len(spectra), batch_size):
        batch = spectra[start : start + batch_size]
        presence = np.zeros((len(batch), len(ngrams) + 1), np.float32)
        for row, text_ngrams in zip(presence, batch):
            row[ngram_to_column[text_ngrams]] = len(text_ngrams) ** -0.5
        products.append(presence[:, :-1] @ weights)
    return np.vstack(products)
