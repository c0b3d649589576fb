import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from beaconlake.llm.gray_index import GrayIndex, gray_rank
from beaconlake.llm.queries import simhash_groups
from beaconlake.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.comparison import collect_rows
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    random_words,
    read_table_rows,
    make_texts_df,
    with_clashing_columns,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    bit_counts = [
        column.count("1") for column in zip(*(f"{value:064b}" for value in hashes))
    ]
    return sum(
        1 << 63 - bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def close_pairs(values, max_distance: int = 3) -> set[tuple[int, int]]:
    pairs = combinations(sorted(set(values)), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance}


def reference_connected_components(nodes, edges) -> dict:
    components = {node: node for node in nodes}
    while any(components[a] != components[b] for a, b in edges):
        for a, b in edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def clustered_fingerprints(count: int, free_bits: int = 64) -> np.ndarray:
    rng = random.Random(1)
    values = [rng.getrandbits(free_bits) for _ in range(count // 10)]
    while len(set(values)) < count:
        bits_to_flip = rng.sample(range(free_bits), rng.randint(1, 5))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits_to_flip))
    return np.array(sorted(set(values)), np.uint64)


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 2**40 + 5, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> np.uint64(1))).tolist() == ranks.tolist()


@pytest.mark.parametrize("distance", [0, 3, 7])
def test_index_finds_each_close_pair_within_cell_once(distance):
    values = clustered_fingerprints(700)
    index = GrayIndex(values, (values % np.uint64(2)).astype(int))
    actual = [
        tuple(sorted(index.fingerprints[list(pair)].tolist()))
        for left, right in index.close_pairs(distance)
        for pair in zip(left, right)
    ]
    expected = {
        (a, b) for a, b in close_pairs(values.tolist(), distance) if a % 2 == b % 2
    }
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("free_bits", [64, 30])
def test_splitting_oversized_cells_preserves_connected_components(spark, free_bits):
    values = clustered_fingerprints(600, free_bits).view(np.int64).tolist()
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    edges = collect_rows(find_fingerprint_edges(fingerprints, 3, capacity=16))
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, close_pairs(values))


def test_sample_with_edited_copies_matches_brute_force(spark, sample, tmp_path):
    texts = read_table_rows(sample, "documents", "doc_id", "text")
    texts += [(-1 - doc_id, f"{text} edited") for doc_id, text in texts[:300]]
    make_texts_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sorted(texts)
    }
    components = reference_connected_components(
        fingerprints.values(), close_pairs(fingerprints.values())
    )
    representatives = {
        components[value]: doc_id for doc_id, value in reversed(fingerprints.items())
    }
    expected = [
        (doc_id, f"{value:016x}", representatives[components[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert len(representatives) < len(set(fingerprints.values()))
    assert collect_rows(simhash_groups(spark, str(tmp_path))) == expected


LONG_TEXT_WORDS = random_words(0, 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One\x0bTWO"),
    (5, "one two"),
    (5, "one two"),
    (6, "ÉCOLE x"),
    (7, "école x"),
    (9, " ".join(LONG_TEXT_WORDS)),
    (8, " ".join(["other", *LONG_TEXT_WORDS[1:]])),
    (None, "one two"),
    (None, "all on its own"),
    (None, "all on its own"),
]


def test_grouping_handles_edge_case_rows(spark):
    documents = with_clashing_columns(
        make_texts_df(spark, EDGE_CASE_ROWS), "fingerprint", "component_id"
    )
    groups = find_near_duplicate_groups(documents)
    assert collect_rows(groups, "doc_id", "component_id") == [
        *[(None, None), (None, None), (None, 4), (1, 1), (2, 1), (3, 1)],
        *[(4, 4), (5, 4), (5, 4), (6, 6), (7, 7), (8, 8), (9, 8)],
    ]
    actual = {
        (doc_id, value % 2**64)
        for doc_id, value in collect_rows(groups, "doc_id", "fingerprint")
    }
    assert actual == {
        (doc_id, reference_fingerprint(text)) for doc_id, text in EDGE_CASE_ROWS
    }


def test_dedup_keeps_exactly_one_row_per_group(spark):
    deduplicated = drop_near_duplicates(
        with_clashing_columns(make_texts_df(spark, EDGE_CASE_ROWS))
    )
    assert collect_rows(deduplicated, "doc_id") == [
        (None,),
        (1,),
        (4,),
        (6,),
        (7,),
        (8,),
    ]
    assert_clashing_columns_kept(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_texts_df(spark, [])).isEmpty()
    assert drop_near_duplicates(make_texts_df(spark, [])).isEmpty()
