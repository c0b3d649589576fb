import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from beaconlake.llm.cliques import POSTING_LIST_KEYS
from beaconlake.llm.embedding_dedup import find_near_duplicate_vectors
from beaconlake.llm.pivot_index import PivotIndex, normalize_rows
from beaconlake.llm.plain_sql import EMBEDDING_GROUPS_SQL
from beaconlake.llm.queries import embedding_groups
from beaconlake.llm.sections import with_sections
from tests.comparison import collect_rows
from tests.llm.corpora import assert_matches_sql, make_vectors_df, with_clashing_columns


def random_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, seed: int = 1
) -> np.ndarray:
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = np.random.default_rng(seed).standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def random_unit_vectors(count: int, dimensions: int = 64) -> np.ndarray:
    return normalize_rows(
        np.random.default_rng(99).standard_normal((count, dimensions))
    )


@pytest.mark.parametrize("dimensions", [2, 3, 8, 64, 384])
@pytest.mark.parametrize("corpus_size", [500, 10**10])
def test_recall_at_threshold_across_dimensions_and_corpus_sizes(
    dimensions, corpus_size
):
    index = PivotIndex()
    vectors = random_unit_vectors(500, dimensions)
    pivots = index.pivots(dimensions, corpus_size)
    left, right = (
        index.describe(side, pivots)
        for side in (vectors, random_vectors_at_cosine(vectors, 0.95))
    )
    candidate_counts = [
        sum(
            index.candidates(a[None], b[None], pivot).item()
            for pivot in set(a[: index.posted]) & set(b[: index.posted])
        )
        for a, b in zip(left, right)
    ]
    assert max(candidate_counts) == 1
    assert np.mean(candidate_counts) >= 0.97


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    base = random_unit_vectors(1000)
    vectors = np.vstack(
        [
            base,
            random_vectors_at_cosine(base[:500], 0.9501),
            random_vectors_at_cosine(base[500:], 0.9499),
        ]
    )
    result = find_near_duplicate_vectors(
        make_vectors_df(spark, enumerate(vectors.tolist()))
    )
    actual = set(collect_rows(result.filter("NOT kept"), "component_id", "vec_id"))
    expected = set(
        map(tuple, np.argwhere(np.triu(vectors @ vectors.T >= 0.95, 1)).tolist())
    )
    assert actual <= expected
    assert len(actual) >= 0.97 * len(expected) > 0


def test_tiled_skewed_cluster_matches_brute_force(spark, tmp_path):
    base = random_unit_vectors(400)
    near_duplicates = random_vectors_at_cosine(np.repeat(base[:1], 200, axis=0), 0.999)
    border_points = [
        random_vectors_at_cosine(np.repeat(base[:1], 40, axis=0), 0.985, seed)
        for seed in (2, 3)
    ]
    angles = np.arange(1, 9)[:, None] * 0.17
    chain = np.cos(angles) * base[1] + np.sin(angles) * random_vectors_at_cosine(
        base[1:2], 0
    )
    duplicates = [near_duplicates[:50], 3 * near_duplicates[:5]]
    vectors = np.vstack([base, near_duplicates, *duplicates, *border_points, chain])
    embeddings = make_vectors_df(spark, enumerate(vectors.tolist()))
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    result = find_near_duplicate_vectors(embeddings, part_rows=32)
    assert_matches_sql(result, EMBEDDING_GROUPS_SQL, tmp_path, "embeddings")


def test_splitting_posting_lists_does_not_change_results(spark):
    base = random_unit_vectors(500)
    index = PivotIndex(described=6, posted=3, min_shared=5)
    cluster = random_vectors_at_cosine(np.repeat(base[:1], 30, axis=0), 0.999)
    vectors = np.vstack(
        [
            base,
            cluster,
            *(random_vectors_at_cosine(base, 0.99, seed) for seed in (1, 2)),
        ]
    )
    embeddings = make_vectors_df(spark, enumerate(vectors.tolist()))
    expected = collect_rows(find_near_duplicate_vectors(embeddings, index=index))
    assert (
        collect_rows(find_near_duplicate_vectors(embeddings, index=index, part_rows=4))
        == expected
    )
    assert sum(n_links for _, n_links, _, _ in expected) > 2000


def test_splits_only_long_posting_lists_of_dissimilar_vectors(spark):
    rng = np.random.default_rng(0)
    dissimilar = [
        (0, [0, *(3 + rng.choice(5000, 15, replace=False)).tolist()])
        for _ in range(4000)
    ]
    similar = [(1, list(range(1, 17)))] * 4000
    short = [(2, [2, *pivots[1:]]) for _, pivots in dissimilar[:100]]
    postings = spark.createDataFrame(
        dissimilar + similar + short, "pivot int, pivots array<int>"
    )
    postings = postings.withColumns(
        {"dimensions": F.lit(64), "clique": F.lit(None).cast("int")}
    )
    sectioned = with_sections(
        postings, postings.groupBy(POSTING_LIST_KEYS).count(), PivotIndex().probes, 32
    )
    sizes = sectioned.groupBy("pivot", "section").count()
    max_sizes = dict(
        collect_rows(sizes.groupBy("pivot").agg(F.max("count").alias("longest")))
    )
    assert max_sizes[0] <= 2 * 32
    assert (max_sizes[1], max_sizes[2]) == (4000, 100)


def test_index_rejects_min_shared_below_two():
    with pytest.raises(ValueError, match="min_shared"):
        PivotIndex(min_shared=1)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    size = 150_000
    noise = (F.xxhash64("id", F.lit(axis)) / 2.0**70 for axis in range(16))
    embedding = F.array(
        *map(sum, zip(noise, random_unit_vectors(1, 16)[0].tolist()))
    ).cast("array<float>")
    embeddings = spark.range(size).select(
        F.col("id").alias("vec_id"), embedding.alias("embedding")
    )
    groups = (
        find_near_duplicate_vectors(embeddings)
        .groupBy("n_links", "component_id")
        .count()
    )
    assert collect_rows(groups) == [(size - 1, 0, size)]


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_sql(
        embedding_groups(spark, sample), EMBEDDING_GROUPS_SQL, sample, "embeddings"
    )


def test_handles_edge_case_rows(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]] * 2
    rows = [*enumerate(invalid), (20, [1.0, 0.0]), (20, [1.0, 0.0]), (21, [1.0, -0.0])]
    rows += [
        (None, [3e38, 1.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [1.0] * 5000),
        (None, None),
    ]
    result = find_near_duplicate_vectors(
        with_clashing_columns(make_vectors_df(spark, rows), "kept")
    )
    assert collect_rows(result) == [
        *[(None, 0, None, False), (None, 3, 20, False)],
        *[(vec_id, 0, vec_id, True) for vec_id in range(12)],
        *[(20, 3, 20, True), (20, 3, 20, True), (21, 3, 20, False)],
        *[(22, 0, 22, True), (23, 0, 23, True)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_vectors_df(spark, [])).isEmpty()
