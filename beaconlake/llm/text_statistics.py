"""Document-level text quality features for any whitespace-delimited language."""

import math
from collections import Counter
from typing import NamedTuple

import numpy as np

SHORT_WORD_BYTES = 3

# UTF-8 byte classes. Non-ASCII bytes (other scripts, accented letters) count as lowercase.
_LOWER = [*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]
_UPPER = [*range(ord("A"), ord("Z") + 1)]
_DIGITS = [*b"0123456789"]
_SPACES = [*b" \t\n\v\f\r"]
_PUNCTUATION = [*b".,;:?'\"()-"]
_SENTENCE_TERMINATORS = (b".", b"!", b"?", b'"')


class TextStatistics(NamedTuple):
    """Text features. Sizes use logs and rare-class ratios use square roots for comparable scales."""

    size: float = 0.0
    word_length: float = 0.0
    line_length: float = 0.0
    byte_entropy: float = 0.0
    lower_case: float = 0.0
    upper_case: float = 0.0
    digits: float = 0.0
    punctuation: float = 0.0
    symbols: float = 0.0
    short_words: float = 0.0
    commonest_word: float = 0.0
    repeated_words: float = 0.0
    single_use_words: float = 0.0
    repeated_lines: float = 0.0
    finished_lines: float = 0.0


def text_statistics(text: bytes) -> TextStatistics:
    """Compute statistics for UTF-8 text, returning all zeros if it has no words."""
    word_counts = Counter(text.split())
    if not word_counts:
        return TextStatistics()
    counts = np.fromiter(word_counts.values(), int)
    lengths = np.fromiter(map(len, word_counts), int)
    n_words = counts.sum()
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    lower, upper, digits, spaces, punctuation = (
        byte_freqs[byte_class].sum()
        for byte_class in (_LOWER, _UPPER, _DIGITS, _SPACES, _PUNCTUATION)
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    return TextStatistics(
        size=math.log(n_words),
        word_length=math.log(counts @ lengths / n_words),
        line_length=math.log(n_words / len(lines)),
        byte_entropy=-nonzero_freqs @ np.log(nonzero_freqs),
        lower_case=lower,
        upper_case=upper,
        digits=math.sqrt(digits),
        punctuation=math.sqrt(punctuation),
        symbols=math.sqrt(max(0, 1 - lower - upper - digits - spaces - punctuation)),
        short_words=counts[lengths <= SHORT_WORD_BYTES].sum() / n_words,
        commonest_word=(counts.max() - 1) / n_words,
        repeated_words=1 - len(word_counts) / n_words,
        single_use_words=np.mean(counts == 1),
        repeated_lines=1 - len(set(lines)) / len(lines),
        finished_lines=sum(line.endswith(_SENTENCE_TERMINATORS) for line in lines)
        / len(lines),
    )
