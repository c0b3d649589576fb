import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from beaconlake.llm.batches import as_matrix
from beaconlake.llm.corpus import in_fold, read_table
from beaconlake.llm.isotonic import pool_adjacent_violators
from beaconlake.llm.quality import (
    BANDWIDTH,
    FourierFeatures,
    fit_quality_model,
    labelled_statistics,
)
from beaconlake.llm.queries import quality_model, quality_scores
from beaconlake.llm.ridge import solve_ridge, compute_gram_matrices
from tests.comparison import collect_rows
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    get_executed_plan,
    read_table_rows,
    make_texts_df,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((40, 15))
    features = FourierFeatures.drawn(np.zeros(15), np.ones(15), seed=1)(points)[:, :-1]
    sq_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert (
        np.abs(features @ features.T - np.exp(-sq_distances / 2 / BANDWIDTH**2)).mean()
        < 0.05
    )


def test_distributed_ridge_matches_closed_form_solution(spark):
    matrix = np.random.default_rng(0).standard_normal((90, 4))
    rows = [(i % 2, row) for i, row in enumerate(matrix.tolist())]
    examples = spark.createDataFrame(rows, "fold int, row array<double>")
    gram_matrices = compute_gram_matrices(
        examples, lambda x: as_matrix(x["row"]), 4, folds=2, task_rows=20
    )
    assert gram_matrices[1] == pytest.approx(matrix[1::2].T @ matrix[1::2])
    x, y = matrix[:, :3], matrix[:, 3:]
    expected = np.linalg.solve(x.T @ x + np.eye(3), x.T @ y)
    assert solve_ridge(gram_matrices.sum(axis=0), np.eye(3)) == pytest.approx(expected)


def test_adjacent_violators_are_pooled_by_weight():
    rates = pool_adjacent_violators(
        np.array([0, 1, 1, 0, 2]), np.array([1, 1, 2, 1, 2])
    )
    assert rates.tolist() == [0, 0.5, 0.5, 0.5, 1]


def test_held_out_labels_are_predicted_with_calibrated_scores(spark, large_sample):
    labels = dict(read_table_rows(large_sample, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, large_sample).collect()
    assert len(rows) == len(read_table_rows(large_sample, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    holdout = [
        (row, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row, y_true in holdout if y_true == label]
            )
            >= 0.95
        )
    assert np.mean([(row.score - y_true) ** 2 for row, y_true in holdout]) < 0.01


def test_held_out_labels_do_not_affect_predictions(spark, sample, tmp_path):
    flipped = F.when(in_fold(1, of=3), 1 - F.col("quality")).otherwise(F.col("quality"))
    labels = read_table(spark, sample, "labels").withColumn("quality", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    baseline_df, flipped_df = (
        quality_scores(spark, corpus_dir) for corpus_dir in (sample, str(tmp_path))
    )
    assert collect_rows(baseline_df, "doc_id", "predicted") == collect_rows(
        flipped_df, "doc_id", "predicted"
    )


def test_scoring_handles_edge_case_rows(spark, sample):
    model = quality_model(read_table(spark, sample, "documents"), sample)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "x"),
        (4, "Spam " * 400),
        (4, "Spam " * 400),
    ]
    rows += [(5, "a" * 2_000_000)]
    scored = model.score(with_clashing_columns(make_texts_df(spark, rows), "score"))
    assert (
        collect_rows(scored.filter("doc_id < 4"), "score", "predicted")
        == [(0.0, 0)] * 3
    )
    assert collect_rows(scored.filter("doc_id = 4"), "predicted") == [(0,), (0,)]
    assert scored.filter("score BETWEEN 0 AND 1").count() == len(rows)
    assert_clashing_columns_kept(scored)
    assert "Exchange" not in get_executed_plan(scored)


def test_broadcast_and_shuffle_joins_return_same_examples(spark, sample):
    tables = [read_table(spark, sample, name) for name in ("documents", "labels")]
    broadcast_df = labelled_statistics(*tables)
    shuffled_df = labelled_statistics(*tables, broadcast_labels=0)
    plan = get_executed_plan(broadcast_df)
    assert plan.index("ArrowEvalPython") < plan.index("BroadcastHashJoin")
    assert "hashpartitioning" not in plan
    assert sorted(broadcast_df.collect()) == sorted(shuffled_df.collect()) != []


@pytest.mark.parametrize("limit", [0, 10])
def test_averages_conflicting_labels_and_ignores_invalid_labels(spark, limit):
    documents = with_clashing_columns(
        make_texts_df(spark, [(1, "so so"), (None, "x"), (2, "y")])
    )
    labels = spark.createDataFrame(
        [(1, 0), (1, 1), (None, 0), (2, None), (3, 0)], LABELS_SCHEMA
    )
    model = fit_quality_model(
        documents, with_clashing_columns(labels), broadcast_labels=limit
    )
    assert collect_rows(model.score(documents), "score", "predicted") == [(0.5, 1)] * 3


def test_model_without_labels_accepts_all_nonblank_texts(spark):
    model = fit_quality_model(
        make_texts_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_rows(
        model.drop_rejected(make_texts_df(spark, [(1, "a"), (2, None)]))
    ) == [(1, "a")]
    assert model.score(make_texts_df(spark, [])).isEmpty()
