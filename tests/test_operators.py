"""Tests comparing the generic operators with brute-force reference implementations."""

import math
import statistics
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from beaconlake.operators import quantiles, sequences, similarity
from beaconlake.operators.graph import connected_components
from beaconlake.operators.joins import skew_aware_join, tiled_join
from beaconlake.operators.sessions import (
    aggregate_scan_spans,
    with_scan_counts,
    sessionize,
)
from beaconlake.schemas import BRONZE_STATIONS
from tests.comparison import assert_same_rows, collect_rows
from tests.rows import NOON, at, make_df, make_station_row


@pytest.fixture
def random():
    return Random(7)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def random_sets(random, owners: int, items: int) -> dict[int, set[int]]:
    """Generate a random set per owner. All contain item 0, and many derive from an earlier set."""
    sets = {}
    for owner in range(owners):
        base = random.choice([set(), *sets.values()])
        sampled_items = {item for item in base if random.random() < 0.8}
        sets[owner] = {
            0,
            *sampled_items,
            *random.sample(range(items), random.randrange(5)),
        }
    return sets


def make_members_df(spark, sets, schema="owner int, item int"):
    return make_df(
        spark,
        schema,
        [(owner, item) for owner, items in sets.items() for item in items],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, how):
    left = make_df(spark, "key int, a int", [(0, 1), (0, 2), (1, 3), (None, 4)])
    right = make_df(spark, "key int, b int", [(0, 5), (0, 6), (2, 7), (None, 8)])
    assert_same_rows(
        skew_aware_join(left, right, ["key"], how), left.join(right, "key", how)
    )


def test_tiled_join_emits_each_pair_once(spark, random):
    def make_skewed_df(value_col):
        rows = [(random.choice([0, 0, 0, 1, n, None]), n % 30) for n in range(40)]
        return make_df(spark, f"key int, {value_col} int", rows)

    left = make_skewed_df("a")
    right = make_skewed_df("b")
    assert_same_rows(tiled_join(left, right, ["key"], tile=3), left.join(right, "key"))


def test_connected_components_handles_long_chain_star_and_self_loop(spark, random):
    chain = random.sample(range(100, 300), 200)
    edges = [
        *pairwise(chain),
        *((5, leaf) for leaf in range(1, 40)),
        (900, 900),
        (51, 50),
        (50, 51),
    ]
    expected = [(node, 1, 39) for node in range(1, 40)] + [(50, 50, 2), (51, 50, 2)]
    expected += [(node, 100, 200) for node in range(100, 300)]
    assert (
        collect_rows(connected_components(make_df(spark, "a int, b int", edges)))
        == expected
    )


@pytest.mark.parametrize(
    "threshold, min_shared, across",
    [
        (Fraction(1, 2), 1, None),
        (Fraction(1, 10), 3, None),
        (Fraction(1, 3), 1, "team"),
    ],
)
def test_find_similar_sets_matches_brute_force_jaccard(
    spark, random, threshold, min_shared, across
):
    sets = random_sets(random, owners=80, items=60)
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if len(x & y) >= max(min_shared, threshold * len(x | y))
        and (not across or a % 3 != b % 3)
    ]
    members = make_members_df(spark, sets).withColumn("team", F.col("owner") % 3)
    actual = similarity.find_similar_sets(
        members, threshold, min_shared=min_shared, across=across
    )
    assert expected and collect_rows(actual) == expected


def test_item_shared_by_all_sets_generates_no_candidate_pairs(spark):
    # A self-join on item -1 would produce 45 billion pairs.
    items = F.array(F.lit(-1), F.greatest("id", F.lit(1)))
    members = spark.range(300_000).select(
        F.col("id").alias("owner"), F.explode(items).alias("item")
    )
    assert collect_rows(similarity.find_similar_sets(members, Fraction(1, 2))) == [
        (0, 1, 2, 1.0)
    ]


def test_identical_sets_in_same_group_are_not_compared(spark):
    members = spark.range(200_000).selectExpr(
        "id AS owner", "id DIV 1000000 AS item", "id = 0 AS team"
    )
    assert (
        similarity.find_similar_sets(members, Fraction(1, 2), across="team").count()
        == 199_999
    )


def test_find_overlapping_sets_counts_shared_items(spark, random):
    sets = {
        owner: items - {0}
        for owner, items in random_sets(random, owners=25, items=200).items()
    }
    expected = [
        (a, b, len(x), len(y), len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if x & y
    ]
    assert (
        collect_rows(similarity.find_overlapping_sets(make_members_df(spark, sets)))
        == expected
    )


def test_compute_union_sizes_counts_distinct_members(spark, random):
    groups = random_sets(random, 12, items=40)
    owner_groups = random_sets(random, 30, items=12)
    expected = [
        (owner, len(set().union(*map(groups.get, ids))))
        for owner, ids in owner_groups.items()
    ]
    sizes = similarity.compute_union_sizes(
        make_members_df(spark, owner_groups, "owner int, group int"),
        make_members_df(spark, groups, "group int, member int"),
    )
    assert collect_rows(sizes) == expected


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_across_time_buckets(spark, random, forward):
    def make_timestamped_rows(count):
        times = [None, *(NOON + timedelta(seconds=7 * step) for step in range(60))]
        return [
            (n, random.choice(["a", "a", "b", None]), random.choice(times))
            for n in range(count)
        ]

    def find_match(key, time):
        key_events = [(t, n) for n, k, t in events if key and time and t and k == key]
        candidates = [
            event
            for event in key_events
            if (event[0] >= time if forward else event[0] <= time)
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    probes = make_timestamped_rows(150)
    events = make_timestamped_rows(60)
    left, right = (
        make_df(spark, "n int, key string, time timestamp_ntz", r)
        for r in (probes, events)
    )
    joined = sequences.as_of_join(
        left, right, ["key"], "time", ["time", "n"], forward=forward
    )
    assert collect_rows(joined, "n", "match.n") == [
        (n, find_match(key, time)) for n, key, time in probes
    ]


def test_row_numbers_and_gaps_span_bucket_boundaries(spark, random):
    rows = [
        (random.choice("aab"), value) for value in random.sample(range(1000), 90)
    ] + [("c", 5)]
    groups = {key: sorted(values) for key, values in sorted(group_by_key(rows).items())}
    df = make_df(spark, "key string, value int", rows)
    bucket = F.floor(F.col("value") / 50)

    assert collect_rows(sequences.with_row_number(df, ["key"], ["value"], bucket)) == [
        (key, value, n)
        for key, group in groups.items()
        for n, value in enumerate(group, start=1)
    ]
    assert collect_rows(
        sequences.summarize_gaps(df.union(df), ["key"], "value", bucket)
    ) == [
        (
            key,
            len(group),
            group[0],
            group[-1],
            max((b - a for a, b in pairwise(group)), default=None),
        )
        for key, group in groups.items()
    ]


@pytest.mark.parametrize(
    "id_type, spell", [("bigint", int), ("string", "{:08x}".format)]
)
def test_rows_with_equal_timestamps_are_ordered_by_id(spark, random, id_type, spell):
    times = [NOON] * 6 + [at("11:00"), at("12:00:03"), at("12:00:30")]
    ids = map(spell, random.sample(range(8 << sequences.ID_BUCKET_BITS), 200))
    rows = [
        (random.choice(["a", None]), random.choice(times), row_id) for row_id in ids
    ]
    groups = {
        key: sorted(row[1:] for row in rows if row[0] == key) for key in (None, "a")
    }
    scans = make_df(spark, f"key string, time timestamp_ntz, id {id_type}", rows)

    assert collect_rows(
        sequences.with_row_number_by_time(scans, ["key"], "time", "id")
    ) == [
        (key, *row, n)
        for key, group in groups.items()
        for n, row in enumerate(group, start=1)
    ]
    assert collect_rows(sequences.with_previous_time(scans, ["key"], "time", "id")) == [
        (key, *row, previous_row[0])
        for key, group in groups.items()
        for previous_row, row in pairwise([(None,), *group])
    ]


def test_medians_and_percentiles_are_exact(spark, random):
    rows = [
        (size, random.randrange(-40, 40))
        for size in (1, 2, 99, 100, 101)
        for _ in range(size)
    ]
    df = make_df(spark, "key int, value bigint", rows)
    groups = group_by_key(rows)

    medians = (
        quantiles.histogram(df, ["key"], "value")
        .groupBy("key")
        .agg(quantiles.median("value"))
    )
    assert dict(collect_rows(medians)) == {
        key: statistics.median(group) for key, group in groups.items()
    }

    counts = df.withColumn("frequency", F.lit(1))
    assert dict(
        collect_rows(
            quantiles.high_cardinality_percentile(
                counts, ["key"], "value", 45, band_width=7
            )
        )
    ) == {
        key: sorted(group)[math.ceil(Fraction(45, 100) * key) - 1]
        for key, group in groups.items()
    }


def test_sessionize_splits_on_gaps_over_30_minutes_and_counts_distinct_scans(spark):
    readings = [
        (1, "10:10"),
        (1, "10:40"),
        (2, "11:10"),
        (1, "11:40:00.000001"),
        (None, "11:50"),
    ]
    rows = [
        make_station_row(n, scan_id, received_at=at(time))
        for n, (scan_id, time) in enumerate(readings)
    ]
    spans = aggregate_scan_spans(make_df(spark, BRONZE_STATIONS, rows), ["mac"])
    sessions = sessionize(with_scan_counts(spans, ["mac"]), ["mac"])
    assert collect_rows(
        sessions, "session", "first_seen", "last_seen", "scan_count"
    ) == [
        (1, at("10:10"), at("11:10"), 2),
        (2, at("11:40:00.000001"), at("11:50"), 1),
    ]
