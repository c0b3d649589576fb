"""Quality classifier using calibrated Gaussian-kernel ridge regression over text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel, so the normal equations
have a fixed size and can be summed over all labelled rows. Summing them per fold allows calibration
on out-of-fold scores, so no labels need to be reserved for a separate calibration set.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.llm.batches import as_bytes, as_lists, as_matrix, as_struct, map_slices
from beaconlake.llm.columns import sanitized_text, with_struct_fields
from beaconlake.llm.isotonic import Calibration, fit_calibration
from beaconlake.llm.ridge import ROWS_PER_BATCH, solve_ridge, compute_gram_matrices
from beaconlake.llm.text_statistics import TextStatistics, text_statistics
from beaconlake.operators.joins import skew_aware_join
from beaconlake.sources.scratch import materialize

FREQUENCIES = 128
# The kernel's length scale, in standard deviations of the statistics.
BANDWIDTH = 6.0
REGULARIZATION = 0.05
FOLDS = 4
ACCEPTANCE_THRESHOLD = 0.5
# Maximum number of labelled ids to broadcast (about 64 MB per executor).
MAX_BROADCAST_LABELS = 1_000_000

_NUM_STATISTICS = len(TextStatistics._fields)


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose inner products approximate a Gaussian kernel, plus an intercept."""

    center: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def drawn(
        cls, mean: np.ndarray, stddev: np.ndarray, seed: int
    ) -> "FourierFeatures":
        directions = np.random.default_rng(seed).standard_normal(
            (len(mean), FREQUENCIES)
        )
        return cls(
            mean, directions / (BANDWIDTH * np.where(stddev > 1e-9, stddev, 1))[:, None]
        )

    def __len__(self) -> int:
        return 2 * FREQUENCIES + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.center) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(FREQUENCIES)
        return np.column_stack([features, np.ones(len(features))])

    def scores(self, statistics: np.ndarray, weights: np.ndarray) -> np.ndarray:
        batches = np.split(
            statistics, range(ROWS_PER_BATCH, len(statistics), ROWS_PER_BATCH)
        )
        return np.concatenate([self(batch) @ weights for batch in batches])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1, and `predicted`, which is 1 if `score` >= 0.5.

        Both depend only on the full `text`; a null text or one with no words scores 0. All rows are
        returned, including duplicates. Existing `score` and `predicted` columns are overwritten,
        and other columns are preserved.
        """
        return with_struct_fields(documents, self._verdict())

    def drop_rejected(self, documents: DataFrame) -> DataFrame:
        """Return the rows that `score` predicts as 1, without adding columns."""
        return documents.filter(self._verdict()["predicted"] == 1)

    def _verdict(self) -> Column:
        return map_slices(sanitized_text(), "score double, predicted int", self._judge)

    def _judge(self, texts: pa.Array) -> pa.Array:
        statistics = _statistics_matrix(texts)
        probabilities = self.calibration(self.features.scores(statistics, self.weights))
        scores = np.where(statistics.any(axis=1), probabilities, 0.0)
        return as_struct(
            score=scores, predicted=(scores >= ACCEPTANCE_THRESHOLD).astype(np.int32)
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    seed: int = 0,
    broadcast_labels: int = MAX_BROADCAST_LABELS,
) -> QualityModel:
    """Fit a classifier on all texts whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Other label values and null ids are ignored, and multiple labels for one id are averaged. With
    no training examples, every text containing a word scores 0.5 and is accepted.
    `broadcast_labels` affects only the join strategy, not the training examples.
    """
    examples = materialize(labelled_statistics(documents, labels, broadcast_labels))
    statistic_cols = [F.col("statistics")[index] for index in range(_NUM_STATISTICS)]
    moments = (
        F.array(*(F.zeroifnull(agg_fn(x)) for x in statistic_cols))
        for agg_fn in (F.avg, F.stddev_pop)
    )
    num_examples, mean, stddev = examples.agg(F.count("*"), *moments).first()
    features = FourierFeatures.drawn(np.array(mean), np.array(stddev), seed)
    if num_examples == 0:
        constant_calibration = Calibration(
            np.zeros(1), np.full(1, ACCEPTANCE_THRESHOLD)
        )
        return QualityModel(features, np.zeros(len(features)), constant_calibration)

    fold_grams = compute_gram_matrices(
        examples, partial(_build_design_matrix, features), len(features) + 1, FOLDS
    )
    total_gram = fold_grams.sum(axis=0)
    penalty = np.diag([REGULARIZATION] * (len(features) - 1) + [0])
    out_of_fold_weights = np.hstack(
        [solve_ridge(total_gram - fold_gram, penalty) for fold_gram in fold_grams]
    )
    scores = map_slices(
        F.col("statistics"),
        "array<double>",
        lambda statistics: as_lists(
            features.scores(as_matrix(statistics), out_of_fold_weights)
        ),
    )
    calibration = fit_calibration(
        examples.select(scores[F.col("fold")].alias("raw"), "label")
    )
    return QualityModel(features, solve_ridge(total_gram, penalty)[:, 0], calibration)


def labelled_statistics(
    documents: DataFrame,
    labels: DataFrame,
    broadcast_labels: int = MAX_BROADCAST_LABELS,
) -> DataFrame:
    """Return each labelled document's `statistics`, `label` and `fold` without shuffling text.

    A small label set is broadcast to filter documents during the scan, so statistics are computed
    only for labelled texts. Otherwise they are computed for every text and shuffled for the join.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    mean_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    )
    statistics = map_slices(
        sanitized_text(), "array<double>", lambda x: as_lists(_statistics_matrix(x))
    )
    if mean_labels.count() <= broadcast_labels:
        texts = documents.select("doc_id", "text").join(
            F.broadcast(mean_labels), "doc_id"
        )
        labelled = texts.withColumn("statistics", statistics)
    else:
        document_statistics = documents.select("doc_id", statistics.alias("statistics"))
        labelled = skew_aware_join(document_statistics, mean_labels, ["doc_id"])
    # Assign duplicate texts to the same fold to prevent leakage between folds.
    return labelled.select(
        "statistics", "label", F.pmod(F.hash("statistics"), FOLDS).alias("fold")
    )


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([text_statistics(text) for text in as_bytes(texts)])


def _build_design_matrix(
    features: FourierFeatures, examples: pa.RecordBatch
) -> np.ndarray:
    return np.column_stack(
        [features(as_matrix(examples["statistics"])), examples["label"]]
    )
