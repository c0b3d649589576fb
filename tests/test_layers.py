"""Unit tests for the silver and gold transformation rules."""

import pytest

from beaconlake.lake import Lake
from beaconlake.plans.gold import gold_network_metrics, compute_network_metrics
from beaconlake.plans.silver import NETWORKS, STATIONS, silver_networks
from beaconlake.plans.views import run_sql
from beaconlake.quality.invariants import layer_invariants
from beaconlake.schemas import BRONZE_NETWORKS, BRONZE_STATIONS
from beaconlake.sources.tables import publish
from tests.comparison import assert_same_rows, collect_rows
from tests.rows import AP, CLIENT, at, make_df, network, make_station_row, write_source


@pytest.fixture
def silver(spark):
    return lambda *rows: NETWORKS.clean(make_df(spark, BRONZE_NETWORKS, rows))


@pytest.fixture
def gold(silver):
    return lambda *rows: compute_network_metrics(silver(*rows))


def test_rssi_bounds_are_inclusive(silver):
    rows = [
        network(n, scan_id=n, rssi=rssi)
        for n, rssi in enumerate([-121, -120, 0, 1, None])
    ]
    assert collect_rows(silver(*rows), "rssi") == [(-120,), (0,)]


def test_deduplication_keeps_highest_rssi_then_lowest_id(silver):
    rows = [
        network(1, rssi=-60),
        network(3, rssi=-40),
        network(2, rssi=-40),
        network(2, rssi=-40),
    ]
    assert collect_rows(silver(*rows), "id") == [(2,)]


def test_deduplication_treats_null_scan_ids_as_equal(silver):
    assert collect_rows(
        silver(network(1, None), network(2, None), network(3, 7)), "id"
    ) == [(1,), (3,)]


def test_bssid_format_variants_are_not_deduplicated(silver):
    rows = [network(1), network(2, bssid=AP.lower()), network(3, bssid=f" {AP}")]
    assert collect_rows(silver(*rows), "bssid") == [(AP,)] * 3


def test_space_only_bssid_is_kept_as_empty_string(silver):
    rows = [
        network(n, ssid=" ", bssid=text, encryption=" ")
        for n, text in enumerate([None, "", " "])
    ]
    assert collect_rows(silver(*rows), "id", "ssid", "bssid", "encryption") == [
        (2, None, "", "")
    ]


def test_open_network_flag_is_never_null(silver):
    rows = [
        network(n, n, encryption=text) for n, text in enumerate([" open ", "WEP", None])
    ]
    assert collect_rows(silver(*rows), "id", "is_open_network") == [
        (0, True),
        (1, False),
        (2, False),
    ]


def test_broadcast_mac_is_dropped_regardless_of_case_and_padding(spark):
    rows = [
        make_station_row(1, mac=" ff:ff:ff:FF:FF:FF "),
        make_station_row(2, mac=CLIENT.lower()),
    ]
    assert collect_rows(
        STATIONS.clean(make_df(spark, BRONZE_STATIONS, rows)), "mac"
    ) == [(CLIENT,)]


def test_gold_aggregates_readings_per_configuration(gold):
    metrics = gold(
        network(1), network(2, bssid=AP.lower(), rssi=-55), network(3, 2, channel=None)
    )
    columns = (
        "channel",
        "scan_count",
        "avg_rssi",
        "min_rssi",
        "max_rssi",
        "ssid_bssid_count",
    )
    assert collect_rows(metrics, *columns) == [
        (None, 1, -50, -50, -50, 1),
        (6, 2, -52.5, -55, -50, 1),
    ]


def test_avg_rssi_rounds_half_away_from_zero(gold):
    rows = [network(n, n, rssi=-45 if n else -46) for n in range(200)]
    assert collect_rows(gold(*rows), "avg_rssi") == [(-45.01,)]


def test_evil_twin_detection_requires_same_ssid_and_window(gold):
    metrics = gold(
        network(1, bssid="A"),
        network(2, bssid=" ", received_at=at("12:29:59")),
        network(3, bssid="C", received_at=at("12:30")),
        network(4, bssid="D", ssid="Cafe"),
    )
    assert collect_rows(metrics, "bssid", "ssid_bssid_count", "is_suspicious") == [
        ("", 2, True),
        ("A", 2, True),
        ("C", 1, False),
        ("D", 1, False),
    ]


@pytest.mark.parametrize("unknown", ["ssid", "received_at"])
def test_rows_with_null_ssid_or_timestamp_are_kept_but_not_flagged(gold, unknown):
    metrics = gold(
        network(1, bssid="A", **{unknown: None}),
        network(2, bssid="B", **{unknown: None}),
    )
    assert (
        collect_rows(metrics, "ssid_bssid_count", "is_suspicious")
        == [(None, False)] * 2
    )


def test_gold_rebuild_is_idempotent(spark, awkward, destination):
    first_run = gold_network_metrics(spark, awkward, destination)
    assert_same_rows(gold_network_metrics(spark, awkward, destination), first_run)


def test_lake_reads_published_silver_only_when_requested(spark, tmp_path):
    lake = write_source(tmp_path, bronze_networks=[network(1)])
    silver_networks(spark, lake, lake)
    write_source(tmp_path, bronze_networks=[network(2, scan_id=2)])
    assert collect_rows(Lake(spark, lake, published=True).networks, "id") == [(1,)]
    assert collect_rows(Lake(spark, lake).networks, "id") == [(1,), (2,)]


def test_run_sql_resolves_table_names_across_layers(spark, tmp_path):
    lake = write_source(tmp_path, bronze_networks=[network(1), network(2, rssi=-60)])
    gold_network_metrics(spark, lake, lake)
    query = "SELECT id, scan_count FROM bronze_networks JOIN gold_network_metrics USING (bssid)"
    assert collect_rows(run_sql(spark, lake, query)) == [(1, 1), (2, 1)]


def test_invariants_detect_invalid_silver_and_stale_gold(spark, tmp_path):
    lake = write_source(tmp_path, bronze_networks=[network(1)])
    gold_network_metrics(spark, lake, lake)
    invalid_df = make_df(
        spark, BRONZE_NETWORKS, [network(1), network(2, scan_id=2, rssi=None)]
    )
    publish(NETWORKS.normalize(invalid_df), lake, NETWORKS.silver)
    assert collect_rows(layer_invariants(spark, lake).filter("violations > 0")) == [
        ("gold_counts_every_silver_row", 1, 1),
        ("network_signal_is_valid", 2, 1),
    ]
