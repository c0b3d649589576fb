import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from beaconlake.llm.corpus import in_fold, read_table
from beaconlake.llm.language import fit_language_model
from beaconlake.llm.queries import predicted_languages
from beaconlake.llm.string_kernel import Landmarks, presence_product, spectrum
from tests.comparison import collect_rows
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    get_executed_plan,
    read_table_rows,
    make_texts_df,
    with_clashing_columns,
)

# Synthetic training examples, one or two per language.
EXAMPLES = [
    ("en", "the cat sat on the mat and thought of the weather"),
    ("en", "the cat sat on the mat and thought of the weather"),
    ("de", "die Katze saß auf der Matte und dachte über das Wetter nach"),
    ("ru", "кошка сидела на коврике и думала о погоде"),
    ("xx", None),
    ("xx", "12 34"),
    (None, "no language is known for this one"),
]


def reference_kernel(first: str, second: str) -> float:
    a, b = (
        {text[i : i + n] for n in (1, 2, 3, 4) for i in range(len(text) - n + 1)}
        for text in (f" {first} ", f" {second} ")
    )
    return len(a & b) / math.sqrt(len(a) * len(b))


def test_ngram_kernel_and_scores_match_reference():
    landmark_texts = ["banana band", "кошка"]
    texts = ["bandana", "", "кот и кошка"]
    landmarks = Landmarks(list(map(spectrum, landmark_texts)))
    spectra = list(map(spectrum, texts))
    expected = np.array(
        [
            [reference_kernel(text, landmark) for landmark in landmark_texts]
            for text in texts
        ]
    )
    assert landmarks.kernel(spectra) == pytest.approx(expected)
    coefficients = np.array([[1.0, -2.0, 0.5], [3.0, 0.25, 0.0]])
    scores = presence_product(
        spectra, landmarks.grams, landmarks.gram_weights(coefficients)
    )
    assert scores == pytest.approx(expected @ coefficients, abs=1e-5)


def test_predicts_language_of_held_out_documents(spark, sample):
    labels = dict(read_table_rows(sample, "documents", "doc_id", "lang"))
    rows = predicted_languages(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    relabeled_lang = F.when(in_fold(2, of=4), "held out").otherwise(F.col("lang"))
    documents = read_table(spark, sample, "documents").withColumn(
        "lang", relabeled_lang
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        predicted_languages(spark, str(tmp_path))
        .filter("lang_pred = 'held out'")
        .isEmpty()
    )


def test_handles_edge_case_rows(spark):
    examples = with_clashing_columns(
        spark.createDataFrame(EXAMPLES, "lang string, text string")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34 ²"),
        (None, "the weather"),
        (4, "КОШКА"),
        (4, "КОШКА"),
    ]
    rows.append((5, "1 " * 500_000 + "die Katze dachte über das Wetter nach"))
    documents = with_clashing_columns(make_texts_df(spark, rows), "score", "lang")
    predictions = fit_language_model(examples).predict(documents)
    assert collect_rows(predictions, "doc_id", "lang_pred") == [
        *[
            (None, "en"),
            (1, "und"),
            (2, "und"),
            (3, "und"),
            (4, "ru"),
            (4, "ru"),
            (5, "de"),
        ]
    ]
    assert collect_rows(predictions.filter("doc_id < 4"), "score") == [(0.0,)] * 3
    assert_clashing_columns_kept(predictions)
    assert "Exchange" not in get_executed_plan(predictions)


def test_breaks_ties_by_language_name(spark):
    examples = spark.createDataFrame(
        [("b", "same"), ("a", "same")], "lang string, text string"
    )
    predictions = fit_language_model(examples).predict(
        make_texts_df(spark, [(1, "same")])
    )
    assert collect_rows(predictions, "lang_pred") == [("a",)]


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(spark.createDataFrame([], "lang string, text string"))
    assert collect_rows(model.predict(make_texts_df(spark, [(1, "a")]))) == [
        (1, "a", "und", 0.0)
    ]
    assert model.predict(make_texts_df(spark, [])).isEmpty()
