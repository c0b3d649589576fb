"""Map texts to integer lists using cached results for their distinct chunks and words.

Texts are split into chunks on whitespace. Arrow deduplicates the chunks and reassembles the
results, so only uncached chunks are computed in Python.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa

from beaconlake.llm.word_splitter import WordSplitter

MAX_CACHE_BYTES = 64 << 20
CACHE_ENTRY_BYTES = 130
INT32_BYTES = 4


class ChunkTables(ABC):
    """Per-task cache that maps each chunk to its table: a list of int32 values packed as bytes."""

    def __init__(self, splitter: WordSplitter):
        self._splitter = splitter
        self._cache: dict[str, bytes] = {}
        self._cached_bytes = 0

    @abstractmethod
    def tables_of_words(self, words: Iterable[str]) -> Iterable[tuple[str, bytes]]:
        """Return a (word, table) pair for each distinct normalized word."""

    @abstractmethod
    def split(self, chunk: str) -> list[str]:
        """Split a compound chunk (not a single plain word) into the words `assemble` needs."""

    @abstractmethod
    def assemble(
        self, chunk: str, words: list[str], tables: Mapping[str, bytes]
    ) -> bytes:
        """Build a compound chunk's table from the tables of its words."""

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        chunks = self._splitter.chunks(texts)
        dict_encoded = chunks.flatten().dictionary_encode()
        tables = pa.array(
            self._tables_of(dict_encoded.dictionary.to_pylist()), pa.large_binary()
        )
        _, byte_offsets, data_buffer = tables.take(dict_encoded.indices).buffers()
        offsets = (
            np.frombuffer(byte_offsets, np.int64)[chunks.offsets.to_numpy()]
            // INT32_BYTES
        )
        values = np.frombuffer(data_buffer, np.int32, offsets[-1])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

    def _tables_of(self, chunks: list[str]) -> list[bytes]:
        if self._cached_bytes > MAX_CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        cache = self._cache
        is_plain_word = self._splitter.is_plain_word
        uncached = [chunk for chunk in chunks if chunk not in cache]
        compounds = {
            chunk: self.split(chunk) for chunk in uncached if not is_plain_word(chunk)
        }
        required_words = set().union(*compounds.values())
        tables = {
            word: cache[word]
            for word in required_words
            if word in cache and is_plain_word(word)
        }
        plain_words = (chunk for chunk in uncached if chunk not in compounds)
        tables.update(
            self.tables_of_words(required_words.difference(tables).union(plain_words))
        )

        new_tables = [
            (
                self.assemble(chunk, compounds[chunk], tables)
                if chunk in compounds
                else tables[chunk]
            )
            for chunk in uncached
        ]
        cache.update(zip(uncached, new_tables))
        self._cached_bytes += CACHE_ENTRY_BYTES * len(new_tables) + sum(
            map(len, uncached + new_tables)
        )
        return list(map(cache.__getitem__, chunks))
