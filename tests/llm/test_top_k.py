import math

import numpy as np

from beaconlake.llm.plain_sql import NEAREST_NEIGHBOURS_SQL
from beaconlake.llm.queries import nearest_neighbours
from beaconlake.llm.top_k import top_k_search
from tests.comparison import collect_rows
from tests.llm.corpora import assert_matches_sql, make_vectors_df, with_clashing_columns


def test_sample_matches_reference_sql(spark, large_sample):
    actual = nearest_neighbours(spark, large_sample)
    assert_matches_sql(actual, NEAREST_NEIGHBOURS_SQL, large_sample, "embeddings")


def test_multi_block_search_of_sparse_vectors_with_ties_matches_brute_force(spark):
    values = np.random.default_rng(0).choice([0, 0, 0, 0.5, -0.001], (300, 6))
    rows = list(enumerate(values.tolist()))
    quantized = np.floor(256 * values).astype(int)
    expected = []
    for query_id in range(20):
        scores = (quantized @ quantized[query_id]).tolist()
        top_ids = sorted(
            set(range(300)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    queries = make_vectors_df(spark, rows[:20])
    candidates = make_vectors_df(spark, rows)
    assert (
        collect_rows(top_k_search(queries, candidates, 5, block_components=300))
        == expected
    )


def test_handles_edge_case_rows(spark):
    invalid = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf]),
        (None, [9.0]),
    ]
    valid = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (5, [1.0]),
        (5, [1.0]),
        (6, []),
        (7, [0.0, 0.0]),
    ]
    extreme = [(8, [-1e30, 0.0, 5.0]), (9, [1.0] * 100_000)]
    vectors = with_clashing_columns(
        make_vectors_df(spark, invalid + valid + extreme), "score"
    )
    assert collect_rows(top_k_search(vectors.filter("vec_id < 5"), vectors, 9)) == [
        (0, 1, 9, 131072),
        (0, 2, 5, 65536),
        (0, 3, 6, 0),
        (0, 4, 7, 0),
        (0, 5, 8, -(2**63)),
    ]


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(0, [1.0])])
    for queries, candidates in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert top_k_search(queries, candidates, 5).isEmpty()
