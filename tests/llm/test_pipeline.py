import os
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from beaconlake.llm.corpus import read_table
from beaconlake.llm.queries import quality_scores
from beaconlake.llm.vocabulary import DEFAULT_FILE
from beaconlake.sources.scratch import materialize
from tests.comparison import collect_rows
from tests.llm.corpora import DOCUMENTS_SCHEMA, random_words, with_clashing_columns
from tests.llm.test_simhash import (
    close_pairs,
    reference_fingerprint,
    reference_connected_components,
)
from tests.llm.test_substrings import deduplicate_brute_force

STAGES = dict(corpus_pipeline.STAGES)
PASSAGE, LONG = (" ".join(random_words(count, count)) for count in (30, 50_000))
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "src1", 0),
    (3, PASSAGE, None, "src1", None),
    (3, PASSAGE, None, "src1", None),
    (4, LONG, "en", None, 5),
    (None, PASSAGE, "en", "src2", 1),
]


@pytest.fixture(scope="module")
def outputs(spark, sample) -> list:
    """Return the sample documents followed by the output of each successive stage."""
    tables = [read_table(spark, sample, "documents")]
    for stage in STAGES.values():
        tables.append(materialize(stage(spark, tables[-1], sample)))
    return tables


def test_intermediate_stages_preserve_document_schema(outputs):
    assert [table.dtypes for table in outputs[1:-1]] == [outputs[0].dtypes] * 4


def test_quality_filter_drops_rejected_documents(spark, sample, outputs):
    accepted = quality_scores(spark, sample).filter("predicted = 1")
    assert collect_rows(outputs[1], "doc_id") == collect_rows(accepted, "doc_id")
    assert 0.8 < outputs[1].count() / outputs[0].count() < 0.95


def test_near_dedup_keeps_first_document_per_group(outputs):
    fingerprints = {
        n: reference_fingerprint(text)
        for n, text in collect_rows(outputs[1], "doc_id", "text")
    }
    components = reference_connected_components(
        fingerprints.values(), close_pairs(fingerprints.values())
    )
    representatives = {
        components[value]: (doc_id,) for doc_id, value in reversed(fingerprints.items())
    }
    assert collect_rows(outputs[2], "doc_id") == sorted(representatives.values())


def test_substring_dedup_removes_repeated_passages(outputs):
    expected = deduplicate_brute_force(collect_rows(outputs[2], "doc_id", "text"), 20)
    rows = outputs[3].collect()
    actual = {row.doc_id: row.text.split() for row in rows}
    assert actual == {doc_id: words for doc_id, words in expected.items() if words}
    assert all(row.n_chars == len(row.text) for row in rows)


def test_mixing_downsamples_and_upsamples_documents(outputs):
    row_counts = Counter(collect_rows(outputs[4]))
    assert set(row_counts) < set(collect_rows(outputs[3]))
    assert set(row_counts.values()) == {1, 2}


def test_run_returns_tokenized_mixture(spark, sample, outputs):
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    assert collect_rows(corpus_pipeline.run(spark, sample), "doc_id", "token_ids") == [
        (doc_id, reference_tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in collect_rows(outputs[4], "doc_id", "text")
    ]


def test_failed_run_resumes_after_last_completed_stage(
    spark, sample, tmp_path, monkeypatch
):
    def run_with_filters(first_predicate: str, second_predicate: str):
        stages = [
            (
                name,
                lambda _spark, docs, _corpus_dir, predicate=predicate: docs.filter(
                    predicate
                ),
            )
            for name, predicate in (
                ("first", first_predicate),
                ("second", second_predicate),
            )
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_into(spark, sample, str(tmp_path))

    is_english = "lang = 'en'"
    is_short = "n_chars < 900"
    failing_predicate = "doc_id / (doc_id - doc_id) > 0"
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run_with_filters(is_english, failing_predicate)
    expected = (
        read_table(spark, sample, "documents").filter(is_english).filter(is_short)
    )
    assert (
        collect_rows(run_with_filters(failing_predicate, is_short))
        == collect_rows(expected)
        != []
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for table, schema in (
        ("documents", DOCUMENTS_SCHEMA),
        ("labels", "doc_id bigint, quality int"),
    ):
        spark.createDataFrame([], schema).write.parquet(f"{corpus_dir}/{table}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "stage, expected",
    [
        ("quality_classifier", [None, 3, 3, 4]),
        ("simhash_near_dedup", [1, 3, 4]),
        ("substring_dedup", [1, 2, 3, 3, 4]),
        ("source_mixing", [None, None, 3, 3, 3, 3]),
        ("bpe_encoding", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, empty_corpus, stage, expected):
    documents = with_clashing_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENTS_SCHEMA), "n_removed"
    )
    result = STAGES[stage](spark, documents, empty_corpus)
    assert [row[0] for row in collect_rows(result)] == expected


def test_empty_corpus_returns_no_tokens(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
