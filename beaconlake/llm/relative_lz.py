"""Relative Lempel-Ziv parsing of word sequences against one reference block.

Based on Kuruppu et al., "Relative Lempel-Ziv compression of genomes", 2010. The reference is
indexed with a suffix array, and a sequence is parsed greedily into the longest factors that occur
in the reference.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import count, repeat
from os.path import commonprefix

_UNKNOWN_WORD = "\0"


class ReferenceBlock:
    """An indexed block of a few hundred words. Each distinct word is encoded as one character."""

    def __init__(self, words: Sequence[bytes]):
        self._letters = dict(zip(dict.fromkeys(words), map(chr, count(1))))
        encoded = self._spell(words)
        suffixes = [encoded[start:] for start in range(len(encoded))]
        self._starts = sorted(range(len(encoded)), key=suffixes.__getitem__)
        self._suffixes = [suffixes[start] for start in self._starts]

    def repeated_windows(
        self, words: Sequence[bytes], window_size: int, block_offset: int | None = None
    ) -> bytearray:
        """Return a flag per sliding window of `words`: 1 if it occurs in the block, otherwise 0.

        A window inside a factor matches by definition. Windows that cross a factor boundary are
        looked up individually, because a greedy parse can split a repeat. If `words` is itself part
        of the block, starting at `block_offset`, only occurrences that start before the window count.
        """
        encoded = self._spell(words)
        offset = len(self._starts) if block_offset is None else block_offset
        is_repeated = bytearray(max(len(words) - window_size + 1, 0))
        for start, end in self._factors(encoded, offset):
            crossing_start = max(start, end - window_size + 1)
            is_repeated[start:crossing_start] = b"\1" * (crossing_start - start)
            for pos in range(crossing_start, min(end, len(is_repeated))):
                is_repeated[pos] = self._occurs(
                    encoded[pos : pos + window_size], offset + pos
                )
        return is_repeated

    def _spell(self, words: Sequence[bytes]) -> str:
        return "".join(map(self._letters.get, words, repeat(_UNKNOWN_WORD)))

    def _factors(self, encoded: str, offset: int) -> Iterator[tuple[int, int]]:
        """Yield (start, end) for each greedy factor, skipping unmatched words (literals)."""
        start = 0
        while start < len(encoded):
            length = self._longest_match(encoded[start:], offset + start)
            if length:
                yield start, start + length
            start += length or 1

    def _occurs(self, pattern: str, start_limit: int) -> bool:
        return _UNKNOWN_WORD not in pattern and self._longest_match(
            pattern, start_limit
        ) == len(pattern)

    def _longest_match(self, pattern: str, start_limit: int) -> int:
        """Return the length of the longest `pattern` prefix found starting before `start_limit`."""
        if pattern.startswith(_UNKNOWN_WORD):
            return 0
        insertion_point = bisect_left(self._suffixes, pattern)
        max_length = 0
        for ranks in (
            range(insertion_point - 1, -1, -1),
            range(insertion_point, len(self._starts)),
        ):
            for rank in ranks:
                if self._starts[rank] < start_limit:
                    max_length = max(
                        max_length, len(commonprefix((pattern, self._suffixes[rank])))
                    )
                    break
        return max_length
