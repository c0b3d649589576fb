from collections import Counter
from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from beaconlake.llm.corpus import read_table
from beaconlake.llm.mixing import (
    SLICE_BITS,
    Recipe,
    compute_leaf_budgets,
    mix_documents,
)
from beaconlake.llm.queries import TRAINING_RECIPE, training_mixture
from tests.comparison import collect_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_kept,
    get_executed_plan,
    with_clashing_columns,
)

TWO_DOMAINS = Recipe(domains={"novel": "books", "poem": "books"}, total_tokens=1200)


def budgets_for(spark, recipe: Recipe, **token_counts: int) -> dict[str, int]:
    """Compute each leaf's token budget from available token counts keyed by `<lang>_<source>`."""
    rows = [
        (0, "", *leaf.split("_"), n_tokens) for leaf, n_tokens in token_counts.items()
    ]
    budgets = compute_leaf_budgets(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), recipe, F.col("n_chars")
    )
    return {f"{row.lang}_{row.source}": row.budget for row in budgets.collect()}


def test_domain_language_and_source_weights_multiply(spark):
    recipe = replace(
        TWO_DOMAINS,
        domain_weights={"web": 2},
        lang_weights={"en": 3, "fr": 0},
        source_weights={"poem": 0.5},
    )
    leaves = ("en_blog", "de_blog", "fr_blog", "en_novel", "en_poem", "de_poem")
    assert budgets_for(spark, recipe, **dict.fromkeys(leaves, 5000)) == dict(
        en_blog=600, de_blog=200, en_novel=200, en_poem=100, de_poem=100
    )


@pytest.mark.parametrize(
    "en_novel, de_poem, expected",
    [
        (5000, 5000, dict(en_poem=50, en_novel=250, de_poem=300, en_blog=600)),
        (100, 5000, dict(en_poem=50, en_novel=100, de_poem=450, en_blog=600)),
        (100, 200, dict(en_poem=50, en_novel=100, de_poem=200, en_blog=850)),
    ],
)
def test_unused_budget_is_redistributed_to_siblings_first(
    spark, en_novel, de_poem, expected
):
    token_counts = dict(en_poem=50, en_novel=en_novel, de_poem=de_poem, en_blog=5000)
    assert budgets_for(spark, TWO_DOMAINS, **token_counts) == expected


def test_rounding_preserves_total_and_max_epochs_caps_budgets(spark):
    token_counts = dict(en_a=100, en_b=100, en_c=100)
    assert sorted(
        budgets_for(spark, Recipe(total_tokens=100), **token_counts).values()
    ) == [33, 33, 34]
    oversized_recipe = Recipe(total_tokens=10**15, max_epochs=3)
    assert budgets_for(spark, oversized_recipe, **token_counts) == dict.fromkeys(
        token_counts, 300
    )


def test_each_leaf_selects_longest_prefix_within_budget(spark, sample):
    documents = read_table(spark, sample, "documents")
    epochs_df = documents.withColumn("epoch", F.explode(F.lit([0, 1])))
    ordered_df = epochs_df.orderBy(
        "epoch", F.xxhash64(F.lit(0), "epoch", F.xxhash64("doc_id", "text"))
    )
    rows, expected = ordered_df.collect(), []
    for leaf in compute_leaf_budgets(documents, TRAINING_RECIPE).collect():
        leaf_rows = [
            row for row in rows if (row.lang, row.source) == (leaf.lang, leaf.source)
        ]
        running_totals = accumulate(len(row.text.split()) for row in leaf_rows)
        expected += [
            (row.doc_id, row.epoch)
            for row, n in zip(leaf_rows, running_totals)
            if n <= leaf.budget
        ]
    mixed = training_mixture(spark, sample)
    assert collect_rows(mixed, "doc_id", "epoch") == sorted(expected)
    assert {epoch for _, epoch in expected} == {0, 1}
    assert "Python" not in get_executed_plan(mixed)


def test_skewed_source_is_downsampled_regardless_of_partitioning(spark):
    documents = spark.range(30_000).select(
        F.col("id").alias("doc_id"),
        F.lit("two words").alias("text"),
        F.lit("en").alias("lang"),
        F.when(F.col("id") < 1000, "rare").otherwise("hot").alias("source"),
    )
    recipe = Recipe(total_tokens=10_000, max_epochs=4)
    mixed = collect_rows(mix_documents(documents, recipe), "source", "epoch", "doc_id")
    assert Counter(row[:2] for row in mixed) == {
        ("hot", 0): 2500,
        ("rare", 0): 1000,
        ("rare", 1): 1000,
        ("rare", 2): 500,
    }
    assert (
        collect_rows(
            mix_documents(documents.repartition(3), recipe), "source", "epoch", "doc_id"
        )
        == mixed
    )
    assert (
        collect_rows(
            mix_documents(documents, replace(recipe, seed=1)),
            "source",
            "epoch",
            "doc_id",
        )
        != mixed
    )


def test_two_level_slicing_selects_exact_prefix(spark):
    documents = spark.range(3 << 2 * SLICE_BITS).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "'en' AS lang",
        "'hot' AS source",
        "1 + id % 7 AS n_chars",
    )
    ordered_df = documents.orderBy(
        F.xxhash64(F.lit(0), F.lit(0), F.xxhash64("doc_id", "text"))
    )
    doc_ids, sizes = (
        column.to_numpy() for column in ordered_df["doc_id", "n_chars"].toArrow()
    )
    mixed = mix_documents(
        documents, Recipe(total_tokens=300_000), F.col("n_chars")
    ).toArrow()
    assert sorted(mixed["doc_id"].to_pylist()) == sorted(
        doc_ids[sizes.cumsum() <= 300_000]
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "en", "a", 0),
        (2, " ", "en", "a", 0),
        (3, "x " * 300_000, "en", "a", None),
    ]
    rows += [(None, "x", None, None, 1), (4, "x", None, "a", 1), (4, "x", None, "a", 1)]
    documents = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "epoch"
    )
    mixed = mix_documents(documents, Recipe())
    assert collect_rows(mixed, "doc_id", "epoch") == [(None, 0), (3, 0), (4, 0), (4, 0)]
    assert_clashing_columns_kept(mixed)


def test_tied_rows_exceeding_budget_are_all_excluded(spark):
    documents = spark.createDataFrame([(4, "x", "en", "a", 1)] * 3, DOCUMENTS_SCHEMA)
    assert mix_documents(documents, Recipe(total_tokens=2)).isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(
        spark.createDataFrame([], DOCUMENTS_SCHEMA), TRAINING_RECIPE
    ).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="not negative"):
        Recipe(lang_weights={"en": -1})
