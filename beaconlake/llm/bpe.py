"""Trie-based BPE encoding, and the matching decoding.

Each task inserts its uncached words into a trie and traverses it depth first. A node's state is the
last token of its prefix, computed from the states of its ancestors. A word's encoding is then
recovered by backtracking from its end. No shuffle is required.
"""

from array import array
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.llm.batches import SliceFunction, as_struct, map_slices_with_init
from beaconlake.llm.chunk_tables import ChunkTables
from beaconlake.llm.columns import sanitized_text, with_struct_fields
from beaconlake.llm.trie import Trie
from beaconlake.llm.vocabulary import NO_TOKEN, LastTokenFinder, Vocabulary


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full `text` column into `token_ids`. Null or empty text yields an empty array.

    Special tokens are not inserted, but any that appear literally in the text map to their ids. All
    rows are preserved, including duplicates. Other columns pass through; an existing `token_ids`
    column is overwritten.
    """
    token_ids = map_slices_with_init(
        sanitized_text(), "array<int>", partial(Encoder, vocabulary)
    )
    return documents.withColumn("token_ids", token_ids)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, as defined by the tokenizer file.

    A lossless vocabulary restores the original text, with U+FFFD where the ids form invalid UTF-8.
    A vocabulary with end-of-word markers has no decoder, so its tokens are joined verbatim with
    spaces. Special tokens are kept, null and unknown ids are skipped, and a null array decodes to
    an empty string. Rows and columns pass through as in `encode`.
    """
    texts = map_slices_with_init(
        F.col("token_ids"), "string", partial(decoder, vocabulary)
    )
    return encoded_df.withColumn("decoded", texts)


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode` followed by `decode`, using one Python worker per task instead of two."""

    def init_codec() -> SliceFunction:
        encode_batch = Encoder(vocabulary)
        decode_batch = decoder(vocabulary)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            token_ids = encode_batch(texts)
            return as_struct(token_ids=token_ids, decoded=decode_batch(token_ids))

        return encode_and_decode

    result_schema = "token_ids array<int>, decoded string"
    return with_struct_fields(
        documents, map_slices_with_init(sanitized_text(), result_schema, init_codec)
    )


class Encoder(ChunkTables):
    """Callable that encodes an Arrow array of texts into lists of token ids."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary.splitter)
        self._special_ids = vocabulary.special_ids
        self._after = LastTokenFinder(vocabulary).after

    def split(self, chunk: str) -> list[str]:
        words = []
        for part in self._splitter.around_special_tokens(chunk):
            words += [part] if part in self._special_ids else self._splitter.words(part)
        return words

    def assemble(
        self, chunk: str, words: list[str], tables: Mapping[str, bytes]
    ) -> bytes:
        return b"".join([tables[word] for word in words])

    def tables_of_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        yield from self._walk(Trie(map(str.encode, words)))
        for token, token_id in self._special_ids.items():
            yield token, array("i", [token_id]).tobytes()

    def _walk(self, trie: Trie) -> Iterator[tuple[str, bytes]]:
        """Yield each word in the trie with its packed token ids.

        For each node on the current path, `states` tracks its last token and `starts` that token's
        start offset.
        """
        state_after = self._after
        states, starts = [state_after[NO_TOKEN]], [0]
        for word, prefix_length in trie.depth_first():
            del states[prefix_length + 1 :], starts[prefix_length + 1 :]
            for end in range(len(states), len(word)):
                start = end - 1
                while (inner_token := states[start][word[start:end]][0]) is None:
                    start -= 1
                states.append(state_after[inner_token])
                starts.append(start)

            start = len(word) - 1
            while (final_token := states[start][word[start:]][1]) is None:
                start -= 1
            token_ids = [final_token]
            while start:
                token_ids.append(states[start].token)
                start = starts[start]
            yield word.decode(), array("i", token_ids[::-1]).tobytes()


def decoder(vocabulary: Vocabulary) -> SliceFunction:
    """Build a function that decodes lists of token ids into an Arrow array of texts."""
    pieces, separator = vocabulary.tokens, b" "
    if vocabulary.is_lossless:
        pieces = [
            token and vocabulary.bytes_of(token_id)
            for token_id, token in enumerate(pieces)
        ]
        separator = b""
    token_lookup = pa.array([*pieces, None], pa.binary())

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = pc.list_flatten(id_lists).fill_null(NO_TOKEN).to_numpy()
        tokens = token_lookup.take(
            ids.clip(NO_TOKEN, len(vocabulary.tokens)) % len(token_lookup)
        )
        ends = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        skipped_counts = np.searchsorted(np.flatnonzero(tokens.is_null()), ends)
        offsets = np.append(0, ends - skipped_counts).astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    return decode_batch
