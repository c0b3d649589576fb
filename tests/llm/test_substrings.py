import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beaconlake.llm.plain_sql import REPEATED_PASSAGES_SQL
from beaconlake.llm.queries import repeated_passages
from beaconlake.llm.relative_lz import ReferenceBlock
from beaconlake.llm.substrings import remove_repeated_passages
from tests.comparison import collect_rows
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    assert_matches_sql,
    random_words,
    make_texts_df,
    with_clashing_columns,
)

SMALL_VOCAB_WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40)


def word_ngrams(words, size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def deduplicate_brute_force(rows, size: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_indices = text.split(), set()
        for start, window in enumerate(word_ngrams(words, size)):
            if window in seen:
                removed_indices.update(range(start, start + size))
            seen.add(window)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
    return deduplicated


def make_overlapping_corpus() -> list[tuple[int, str]]:
    """Generate small-vocabulary texts with passages repeated within and across documents."""
    rng = random.Random(3)
    texts = [random_words(0, 1500, 30)]
    for doc_index in range(1, 150):
        words = []
        for _ in range(rng.randint(1, 8)):
            source = rng.choice([*texts, words or ["w0"]])
            start = rng.randrange(len(source))
            passage = source[
                start : start + rng.choice([1, 3, 12, 19, 20, 21, 45, 700])
            ]
            words += passage * (rng.choice([1, 1, 30]) if len(passage) < 30 else 1)
            words += random_words(
                rng.random(), rng.choice([0, 1, 25]), 2 + doc_index % 5
            )
        texts.append(words)
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@settings(deadline=None, database=None, max_examples=300)
@given(SMALL_VOCAB_WORD_LISTS, SMALL_VOCAB_WORD_LISTS, st.integers(1, 6))
def test_flags_exactly_the_windows_present_in_reference(reference, words, size):
    expected = [
        window in word_ngrams(reference, size) for window in word_ngrams(words, size)
    ]
    assert list(ReferenceBlock(reference).repeated_windows(words, size)) == expected


@settings(deadline=None, database=None, max_examples=300)
@given(SMALL_VOCAB_WORD_LISTS, st.integers(0, 10), st.integers(1, 6))
def test_self_comparison_matches_only_earlier_windows(words, start, size):
    windows = word_ngrams(words, size)
    expected = [window in windows[:i] for i, window in enumerate(windows)][start:]
    assert (
        list(ReferenceBlock(words).repeated_windows(words[start:], size, start))
        == expected
    )


@pytest.mark.parametrize("size", [5, 20])
def test_overlapping_corpus_matches_brute_force(spark, size):
    rows = make_overlapping_corpus()
    cleaned = collect_rows(
        remove_repeated_passages(make_texts_df(spark, rows), size), "doc_id", "text"
    )
    assert {
        doc_id: text.split() for doc_id, text in cleaned
    } == deduplicate_brute_force(rows, size)


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_sql(
        repeated_passages(spark, sample), REPEATED_PASSAGES_SQL, sample, "documents"
    )


def test_passage_removal_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c d"), (2, " x\n\na\tb  c d\ny  a b \n")]
    assert collect_rows(remove_repeated_passages(make_texts_df(spark, rows), 3)) == [
        (1, "a b c d", 4, 0, []),
        (2, " x\n\ny  a b \n", 8, 4, [[1, 5]]),
    ]


def test_handles_edge_case_rows(spark):
    passage, long_passage, short_passage = (
        " ".join(random_words(count, count)) for count in (20, 21, 19)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, passage),
        (3, passage),
        (None, passage),
        (None, passage),
    ]
    rows += [
        (4, short_passage),
        (5, short_passage),
        (6, "la " * 200_000),
        (7, f"{long_passage} x"),
        (7, f"{long_passage} y"),
    ]
    cleaned = remove_repeated_passages(
        with_clashing_columns(make_texts_df(spark, rows), "n_words")
    )
    assert collect_rows(cleaned, "doc_id", "n_words", "n_removed") == [
        *[(None, 20, 20), (None, 20, 20), (1, 0, 0), (2, 0, 0), (3, 20, 0), (3, 20, 0)],
        *[(4, 19, 0), (5, 19, 0), (6, 200_000, 199_999), (7, 22, 0), (7, 22, 21)],
    ]
    assert collect_rows(cleaned.filter("doc_id < 3"), "text") == [(None,), ("",)]
    assert_clashing_columns_kept(cleaned)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_texts_df(spark, [])).isEmpty()
