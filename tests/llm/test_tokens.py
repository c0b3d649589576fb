import hashlib
import json
import os
import random
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from beaconlake.llm.bpe import Encoder, decode, decoder, encode, round_trip
from beaconlake.llm.queries import token_digests, token_lengths
from beaconlake.llm.token_counts import (
    count_tokens,
    create_prefix_counter,
    truncated,
    with_prefix_counts,
)
from beaconlake.llm.trie import Trie
from beaconlake.llm.vocabulary import DEFAULT_FILE, Vocabulary
from tests.comparison import collect_rows
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    get_executed_plan,
    read_table_rows,
    make_texts_df,
    with_clashing_columns,
)

LOSSLESS_FILE = "byte_bpe_50k.json"
# Synthetic fragments covering edge cases in normalization, pre-tokenization and BPE merges.
FRAGMENTS = [
    *"a aa ing THE the 's 'RE 'll 'r ' ! !!! ... 7 ½ ß ẞ İ ı Σ ΟΔΟΣ ǅ é ﬁ 世界 한 😀 </w>".split(),
    *[
        "e\N{COMBINING ACUTE ACCENT}",
        "J\N{COMBINING CARON}",
        unicodedata.normalize("NFD", "한"),
    ],
    *map(chr, [0x00, 0x1C, 0x301, 0x338, 0x180E, 0x200D, 0x212B, 0xFEFF]),
    *"  \n\t\x85\xa0\N{EN QUAD}",
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|end", "|>"],
]
EDGE_CASE_ROWS = [
    (None, "no id"),
    (1, None),
    (2, ""),
    (3, " \n "),
    (4, "Twice<|endoftext|>"),
    (4, "Twice<|endoftext|>"),
    (5, "ab" * 100_000),
    (6, "Many more words. " * 200_000),
]


@pytest.fixture(scope="module", params=[DEFAULT_FILE, LOSSLESS_FILE])
def tokenizer(request) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], request.param))


@pytest.fixture(scope="module")
def vocabulary(tokenizer) -> Vocabulary:
    return Vocabulary(tokenizer)


@pytest.fixture(scope="module")
def library(tokenizer) -> Tokenizer:
    return Tokenizer.from_file(tokenizer)


def reference_token_ids(library: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in library.encode_batch_fast(texts, add_special_tokens=False)
    ]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 9))) for _ in range(count)]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_trie_visits_each_prefix_once():
    words = [b"tea", b"t", b"team", b"a", b"tear", b"ten", b"tea", b"teamwork"]
    visits = list(Trie(words).depth_first())
    assert sorted(word for word, _ in visits) == sorted(set(words))
    prefixes = [
        word[:end]
        for word, shared_len in visits
        for end in range(shared_len + 1, len(word) + 1)
    ]
    assert sorted(prefixes) == sorted(
        {w[:end] for w in words for end in range(1, len(w) + 1)}
    )


def test_edge_case_encodings_match_reference(vocabulary, library):
    texts = generate_edge_case_texts(20_000)
    assert Encoder(vocabulary)(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_token_and_token_pair_encodings_match_reference(vocabulary, library):
    stems = [token.removesuffix("</w>") for token in vocabulary.tokens]
    texts = stems + list(
        map(str.__add__, stems, random.Random(0).sample(stems, len(stems)))
    )
    assert Encoder(vocabulary)(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_unicode_character_encodings_match_reference(vocabulary, library):
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    texts = [f"a{chr(code_point)}b !{chr(code_point)}1" for code_point in code_points]
    expected = reference_token_ids(library, texts)
    assert Encoder(vocabulary)(pa.array(texts)).to_pylist() == expected
    composed = list(map(vocabulary.splitter.composed, texts))
    tables = create_prefix_counter(vocabulary).tables(composed)
    assert [table[-1] for table in tables] == list(map(len, expected))
    assert [len(table) - 1 for table in tables] == list(map(len, composed))


def test_prefix_token_counts_match_reference(vocabulary, library):
    originals = generate_edge_case_texts(3000)
    texts = list(map(vocabulary.splitter.composed, originals))
    assert reference_token_ids(library, texts) == reference_token_ids(
        library, originals
    )
    for text, table in zip(texts, create_prefix_counter(vocabulary).tables(texts)):
        prefixes = [text[:end] for end in range(len(text) + 1)]
        assert table.tolist() == list(
            map(len, reference_token_ids(library, prefixes))
        ), text


def test_sample_token_counts_and_digests_match_reference(
    spark, sample, tokenizer, library
):
    doc_ids, texts = zip(
        *sorted(read_table_rows(sample, "documents", "doc_id", "text"))
    )
    rows = list(zip(doc_ids, texts, reference_token_ids(library, list(texts))))
    counts_df = token_lengths(spark, sample, tokenizer)
    lengths = collect_rows(counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit")
    assert lengths == [
        (doc_id, len(text.encode()), len(ids), len(ids) > 2048)
        for doc_id, text, ids in rows
    ]
    assert collect_rows(token_digests(spark, sample, tokenizer)) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(library.decode(ids, False)),
        )
        for doc_id, _, ids in rows
    ]


def test_encodes_and_counts_edge_case_rows(spark, vocabulary, library):
    documents = with_clashing_columns(
        make_texts_df(spark, EDGE_CASE_ROWS), "token_ids", "n_tokens"
    )
    expected = list(
        zip(
            EDGE_CASE_ROWS,
            reference_token_ids(library, [text or "" for _, text in EDGE_CASE_ROWS]),
        )
    )
    encoded = round_trip(documents, vocabulary)
    counts_df = count_tokens(documents, vocabulary, 2)
    assert collect_rows(encoded, "doc_id", "token_ids", "decoded") == [
        (row[0], ids, library.decode(ids, False)) for row, ids in expected
    ]
    assert collect_rows(counts_df, "doc_id", "n_tokens", "over_limit") == [
        (row[0], len(ids), len(ids) > 2) for row, ids in expected
    ]
    for result in (encoded, counts_df):
        assert_clashing_columns_kept(result.filter("doc_id < 5"))
        assert "Exchange" not in get_executed_plan(result)


def test_lossless_vocabulary_round_trips_text(spark):
    vocabulary = Vocabulary(Path(os.environ["TOKENIZER_DIR"], LOSSLESS_FILE))
    rows = list(
        enumerate(
            [*generate_edge_case_texts(5000), " " * 50_000 + "x", "\r\n" * 50_000]
        )
    )
    decoded = decode(encode(make_texts_df(spark, rows), vocabulary), vocabulary)
    assert collect_rows(decoded, "doc_id", "decoded") == rows


def test_invalid_utf8_decoding_matches_reference(vocabulary, library):
    rng = random.Random(0)
    sequences = [rng.choices(range(300), k=rng.randint(0, 6)) for _ in range(5000)]
    sequences += [[token_id] for token_id in range(len(vocabulary.tokens))]
    assert decoder(vocabulary)(pa.array(sequences)).to_pylist() == library.decode_batch(
        sequences, False
    )


def test_decoding_skips_null_and_unknown_ids(spark):
    vocabulary = Vocabulary()
    encoded = encode(make_texts_df(spark, [(1, "Hello, world")]), vocabulary)
    assert collect_rows(decode(encoded, vocabulary), "decoded") == [
        ("hello</w> ,</w> world</w>",)
    ]
    rows = [
        (1, None),
        (2, [None, 320, -5, 99_999, 49_407]),
        (3, []),
        (4, [None]),
        (5, [0]),
    ]
    decoded = decode(
        spark.createDataFrame(rows, "id int, token_ids array<int>"), vocabulary
    )
    texts = [text for _, text in collect_rows(decoded, "id", "decoded")]
    assert texts == ["", "a</w> <|endoftext|>", "", "", "!"]


def test_truncation_finds_longest_prefix_within_budget(spark, vocabulary, library):
    text = "They're unbelievably international, aren't they?"
    documents = make_texts_df(spark, [(1, text)])
    counts = list(
        map(
            len,
            reference_token_ids(library, [text[:end] for end in range(len(text) + 1)]),
        )
    )
    max_lengths = [
        max(end for end, n in enumerate(counts) if n <= budget) for budget in range(12)
    ]
    prefix_counts_df = with_prefix_counts(documents, vocabulary)
    truncated_df = prefix_counts_df.select(F.array(*map(truncated, range(12))))
    assert collect_rows(truncated_df) == [([text[:end] for end in max_lengths],)]
    counts_df = count_tokens(documents, vocabulary, 3)
    assert collect_rows(counts_df, "fitting_chars", "fitting_tokens") == [
        (max_lengths[3], 3)
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    empty_df = make_texts_df(spark, [])
    assert round_trip(empty_df, vocabulary).collect() == []
    assert count_tokens(empty_df, vocabulary, 5).collect() == []


@pytest.mark.parametrize(
    "step, kind",
    [("normalizer", "NFKC"), ("pre_tokenizer", "Whitespace"), ("decoder", "Fuse")],
)
def test_rejects_unsupported_tokenizer(tokenizer, tmp_path, step, kind):
    config = json.loads(Path(tokenizer).read_text(encoding="utf-8")) | {
        step: {"type": kind}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level BPE"):
        Vocabulary(tmp_path / "other.json")
