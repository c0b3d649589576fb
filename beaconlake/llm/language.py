"""Language identification using one-vs-rest kernel ridge regression with a string kernel.

A Nystrom approximation restricts the regression to the span of a set of landmarks, so the linear
system has a fixed size. The landmarks are multiplied into the coefficients once after fitting, so
scoring a batch of texts is a single matrix product with no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.llm.batches import as_struct, map_slices
from beaconlake.llm.columns import map_lookup, sanitized_text, with_struct_fields
from beaconlake.llm.ridge import solve_ridge, compute_gram_matrices
from beaconlake.llm.string_kernel import Landmarks, presence_product, spectrum
from beaconlake.operators.ranking import top_n_per_key
from beaconlake.sources.scratch import materialize

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 1000
OVERSAMPLING = 1.25
LANDMARKS = 256
REGULARIZATION = 0.01
EXAMPLES_PER_TASK = 500


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. `weights` has a row per n-gram hash in `grams`, a column per language."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred` and its `score` in [0, 1], based only on the full `text`.

        Text that is null or has no letters gets `und` with score 0. Ties are broken alphabetically.
        All rows are preserved, including duplicates. Other columns pass through unless they share a
        name with an output column.
        """
        predictions = map_slices(
            sanitized_text(), "lang_pred string, score double", self._guess
        )
        return with_struct_fields(documents, predictions)

    def _guess(self, batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        scores = presence_product(list(map(spectrum, texts)), self.grams, self.weights)
        has_letter = [any(map(str.isalpha, text)) for text in texts]
        top_languages = np.array(self.languages)[scores.argmax(axis=1)]
        return as_struct(
            lang_pred=pa.array(
                np.where(has_letter, top_languages, UNDETERMINED), pa.string()
            ),
            score=np.where(has_letter, scores.max(axis=1).clip(0, 1), 0).astype(
                np.float64
            ),
        )


def fit_language_model(
    documents: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    landmark_count: int = LANDMARKS,
) -> LanguageModel:
    """Train on a deterministic sample of up to `examples_per_language` full texts per `lang`.

    Rows with a null `lang` or no letters are ignored, and duplicate texts count once. With no
    training examples, the model always predicts `und`. `landmark_count` must be at least the number
    of languages.
    """
    labelled_df = documents.select("lang", sanitized_text().alias("text")).filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    counts_df = labelled_df.groupBy("lang").agg(F.approx_count_distinct("text"))
    text_counts = dict(counts_df.orderBy("lang").take(landmark_count + 1))
    if len(text_counts) > landmark_count:
        raise ValueError(
            f"{landmark_count} landmarks are too few for the languages in the data"
        )
    if not text_counts:
        return LanguageModel(
            [UNDETERMINED], np.zeros(1, int), np.zeros((1, 1), np.float32)
        )

    examples = materialize(
        _sample_spectra(labelled_df, text_counts, examples_per_language)
    )
    landmark_rows = examples.orderBy("position", "lang").limit(landmark_count).toArrow()
    landmarks = Landmarks(list(landmark_rows["spectrum"].to_numpy()))
    languages = list(text_counts)
    # Weight by inverse sampling rate so ambiguous texts resolve to the more frequent language.
    class_weights = np.maximum(
        np.array(list(text_counts.values())) / examples_per_language, 1
    )
    gram_matrices = compute_gram_matrices(
        examples.withColumn("fold", F.lit(0)),
        partial(
            _build_design_matrix,
            landmarks,
            languages,
            class_weights / class_weights.mean(),
        ),
        width=len(landmarks) + len(languages),
        task_rows=EXAMPLES_PER_TASK,
    )
    coefficients = solve_ridge(gram_matrices[0], REGULARIZATION * landmarks.kernel())
    return LanguageModel(
        languages, landmarks.grams, landmarks.gram_weights(coefficients)
    )


def _sample_spectra(
    labelled_df: DataFrame, text_counts: dict[str, int], limit: int
) -> DataFrame:
    """Return the n-gram spectra of the `limit` texts with the lowest hashes in each language.

    The approximate `text_counts` are used to prefilter each language to roughly `limit` texts, so
    frequent languages do not skew the ranking tasks.
    """
    unit_hash = F.xxhash64("text") / 2.0**64 + 0.5
    fractions = {
        language: OVERSAMPLING * limit / count
        for language, count in text_counts.items()
    }
    sampled_df = labelled_df.filter(
        unit_hash <= map_lookup(fractions, F.col("lang"), 0.0)
    ).distinct()
    spectra = map_slices(F.col("text"), "array<int>", _spectra).alias("spectrum")
    return top_n_per_key(
        sampled_df.select("lang", unit_hash.alias("draw"), spectra),
        ["lang"],
        ["draw"],
        limit,
    )


def _spectra(texts: pa.Array) -> pa.Array:
    return pa.array(map(spectrum, texts.to_pylist()), pa.list_(pa.int32()))


def _build_design_matrix(
    landmarks: Landmarks,
    languages: list[str],
    weights: np.ndarray,
    examples: pa.RecordBatch,
) -> np.ndarray:
    kernel = landmarks.kernel(examples["spectrum"].to_numpy(zero_copy_only=False))
    one_hot_labels = np.equal.outer(examples["lang"].to_pylist(), languages)
    return (
        np.hstack([kernel, one_hot_labels]) * np.sqrt(one_hot_labels @ weights)[:, None]
    )
