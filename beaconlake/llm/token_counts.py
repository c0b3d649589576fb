"""Exact token counts for every prefix of a text, using dynamic programming.

The token count of a word prefix is one plus the count before its last token. Per-word counts are
accumulated into a table with one entry per character, which supports length, truncation and token
budget queries without re-encoding. No shuffle is required.

Positions are character offsets. If the tokenizer applies NFC normalization, they refer to the
normalized text, which has the same tokens as the original and is identical to it in most corpora.
Counts are not monotonic: a longer prefix can have fewer tokens than a shorter one.
"""

from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.llm.batches import SliceFunction, as_struct, map_slices_with_init
from beaconlake.llm.chunk_tables import INT32_BYTES, ChunkTables
from beaconlake.llm.columns import sanitized_text, with_struct_fields
from beaconlake.llm.vocabulary import NO_TOKEN, LastTokenFinder, Vocabulary
from beaconlake.llm.word_splitter import LONG_CONTRACTIONS

# UTF-8 continuation bytes, which never start a character.
_CONTINUATION_BYTES = frozenset(range(0x80, 0xC0))


def count_tokens(documents: DataFrame, vocabulary: Vocabulary, limit: int) -> DataFrame:
    """Add `n_tokens`, the token count of `text`, and `over_limit`, true if it exceeds `limit`.

    `fitting_chars` and `fitting_tokens` give the length of the longest prefix within the limit.
    Null text is treated as empty. All rows are returned, including duplicates. Existing columns
    with these names are overwritten; other columns pass through.
    """

    def build_result(_texts: list[str], tables: list[np.ndarray]) -> pa.Array:
        totals = np.array([table[-1] for table in tables], np.int64)
        prefix_lengths = [np.flatnonzero(table <= limit)[-1] for table in tables]
        return as_struct(
            n_tokens=totals,
            over_limit=totals > limit,
            fitting_chars=np.array(prefix_lengths, np.int64),
            fitting_tokens=np.array(
                [table[length] for table, length in zip(tables, prefix_lengths)],
                np.int64,
            ),
        )

    if limit < 0:
        raise ValueError("limit must not be negative")
    schema = "n_tokens bigint, over_limit boolean, fitting_chars bigint, fitting_tokens bigint"
    return _with_prefix_results(documents, vocabulary, schema, build_result)


def with_prefix_counts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `prefix_counts`, where element i is the token count of the first i characters of `text`.

    `text` is NFC-normalized if the tokenizer requires it, and nulls become empty strings. Rows and
    columns pass through as in `count_tokens`. Store the result to apply `truncated` with any token
    budget later.
    """

    def build_result(texts: list[str], tables: list[np.ndarray]) -> pa.Array:
        counts = pa.array(tables, pa.list_(pa.int32()))
        return as_struct(text=pa.array(texts, pa.string()), prefix_counts=counts)

    return _with_prefix_results(
        documents, vocabulary, "text string, prefix_counts array<int>", build_result
    )


def truncated(budget: Column | int) -> Column:
    """Return the longest prefix of `text` within `budget` tokens, using stored `prefix_counts`."""
    valid_lengths = F.transform(
        "prefix_counts", lambda count, length: F.when(count <= budget, length)
    )
    return F.left("text", F.array_max(valid_lengths))


def _with_prefix_results(
    documents: DataFrame,
    vocabulary: Vocabulary,
    schema: str,
    build_result: Callable[[list[str], list[np.ndarray]], pa.Array],
) -> DataFrame:
    def init_counter() -> SliceFunction:
        counter = create_prefix_counter(vocabulary)

        def count_batch(batch: pa.Array) -> pa.Array:
            texts = [vocabulary.splitter.composed(text) for text in batch.to_pylist()]
            return build_result(texts, counter.tables(texts))

        return count_batch

    return with_struct_fields(
        documents, map_slices_with_init(sanitized_text(), schema, init_counter)
    )


class PrefixCounter(ChunkTables):
    """Computes prefix token counts from deltas: the change in count caused by each character.

    Each word or chunk table starts with a zero delta for the preceding space or the empty prefix.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary.splitter)
        self._after = LastTokenFinder(vocabulary).after

    def tables(self, normalized_texts: list[str]) -> list[np.ndarray]:
        """Return each text's prefix token counts, from the empty prefix to the full text."""
        deltas = self(pa.array(normalized_texts, pa.string()))
        return [
            row.cumsum(dtype=np.int32) for row in deltas.to_numpy(zero_copy_only=False)
        ]

    def tables_of_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        # Sort for CPU cache locality: adjacent words repeat the same lookups.
        for word in sorted(words):
            deltas = self._steps_of_word(word.encode())
            if word in LONG_CONTRACTIONS:
                # A truncated contraction splits into two single-byte words.
                deltas = [0, 1, 1, sum(deltas) - 2]
            yield word, array("i", deltas).tobytes()

    def split(self, chunk: str) -> list[str]:
        segments = self._ordinary_stretches(chunk)
        return [word for text, _ in segments for word in self._splitter.words(text)]

    def assemble(
        self, chunk: str, words: list[str], tables: Mapping[str, bytes]
    ) -> bytes:
        joined = bytes(INT32_BYTES) + b"".join(
            [tables[word][INT32_BYTES:] for word in words]
        )
        if (
            chunk.lower() == "".join(words)
            and len(joined) == (len(chunk) + 1) * INT32_BYTES
        ):
            return joined
        # The dotted capital I lowercases to two characters, so sum their deltas.
        delta_iter = iter(array("i", joined)[1:])
        deltas = [0]
        for text, special_prefix_len in self._ordinary_stretches(chunk):
            deltas += [
                sum(islice(delta_iter, len(character.lower()))) for character in text
            ]
            if special_prefix_len:
                deltas.append(1 - sum(deltas[-special_prefix_len:]))
        return array("i", deltas).tobytes()

    def _ordinary_stretches(self, chunk: str) -> list[tuple[str, int]]:
        """Split on each special token's last character into (text, token prefix length) pairs.

        A special token is encoded as ordinary text until its last character makes it a single token.
        """
        *parts, rest = self._splitter.around_special_tokens(chunk)
        pairs = zip(parts[::2], parts[1::2])
        return [(text + token[:-1], len(token) - 1) for text, token in pairs] + [
            (rest, 0)
        ]

    def _steps_of_word(self, word: bytes) -> list[int]:
        """Return a leading zero followed by the token count delta for each character of a word.

        `states[i]` and `counts[i]` describe the first i bytes, assuming the word continues.
        Truncating there makes those bytes a complete word, which ends in a final token instead.
        """
        transitions = self._after
        states = [transitions[NO_TOKEN]]
        counts = [0]
        deltas = [0]
        prev_count = 0
        for end, next_byte in enumerate(word[1:] + b" ", 1):
            start, truncated_count = end, 0
            while not truncated_count or len(states) == end:
                start -= 1
                inner, final = states[start][word[start:end]]
                if inner is not None:
                    states.append(transitions[inner])
                    counts.append(counts[start] + 1)
                if final is not None:
                    truncated_count = counts[start] + 1
            if next_byte not in _CONTINUATION_BYTES:
                deltas.append(truncated_count - prev_count)
                prev_count = truncated_count
        return deltas


class LosslessPrefixCounter(PrefixCounter):
    """Prefix counter whose chunks include whitespace, so tables hold one delta per character."""

    def tables(self, normalized_texts: list[str]) -> list[np.ndarray]:
        return [np.insert(table, 0, 0) for table in super().tables(normalized_texts)]

    def tables_of_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        return (
            (word, table[INT32_BYTES:])
            for word, table in super().tables_of_words(words)
        )

    def split(self, chunk: str) -> list[str]:
        """Return the leading whitespace (or a placeholder if there is none), then the words."""
        return [self._splitter.indent(chunk) or " ", *super().split(chunk)]

    def assemble(
        self, chunk: str, words: list[str], tables: Mapping[str, bytes]
    ) -> bytes:
        indent, *words = words
        deltas = array("i", b"".join([tables[word] for word in words]))
        if 1 < len(indent) < len(deltas):
            # Leading whitespace is a single word until following text splits off its last character.
            correction = array("i", tables[indent])[-1] - deltas[len(indent) - 1]
            deltas[len(indent) - 1] += correction
            deltas[len(indent)] -= correction
        delta_iter = iter(deltas)
        chunk_deltas = array("i")
        for text, special_prefix_len in self._ordinary_stretches(chunk):
            chunk_deltas.extend(islice(delta_iter, len(text)))
            if special_prefix_len:
                chunk_deltas.append(1 - sum(chunk_deltas[-special_prefix_len:]))
        return chunk_deltas.tobytes()


def create_prefix_counter(vocabulary: Vocabulary) -> PrefixCounter:
    return (LosslessPrefixCounter if vocabulary.is_lossless else PrefixCounter)(
        vocabulary
    )
