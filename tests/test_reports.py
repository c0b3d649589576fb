"""Edge case tests for the reports, with manually computed expected results."""

from beaconlake.access_points.families import network_families
from beaconlake.access_points.history import ap_churn_daily, ap_config_history
from beaconlake.access_points.reception import ap_availability
from beaconlake.quality.uploads import resent_scans
from beaconlake.security.impostors import encryption_downgrade_twins
from beaconlake.security.lookalikes import lookalike_ssids
from beaconlake.security.spoofing import rssi_shift_alerts
from beaconlake.security.verdicts import twin_alert_triage
from beaconlake.sensors.channels import channel_load
from beaconlake.sensors.health import sensor_health_daily
from tests.comparison import collect_rows
from tests.rows import at, network, scan


def test_longest_gap_is_zero_for_simultaneous_scans_and_null_for_single_scan(
    spark, source_with
):
    source = source_with(
        bronze_scans=[scan(1), scan(2), scan(3, "lab"), scan(3, "lab")]
    )
    gaps = collect_rows(
        sensor_health_daily(spark, source), "device_id", "longest_gap_seconds"
    )
    assert gaps == [("hall", 0), ("lab", None)]


def test_resent_scan_references_earliest_identical_scan_within_two_minutes(
    spark, source_with
):
    times = ["12:00", "12:02", "12:02:00.000001", "12:05"]
    source = source_with(
        bronze_scans=[scan(n, received_at=at(time)) for n, time in enumerate(times)],
        bronze_networks=[network(n, n % 4) for n in range(6)],
    )
    assert collect_rows(resent_scans(spark, source)) == [
        (1, "hall", 0, 1),
        (2, "hall", 1, 1),
    ]


def test_resent_scans_avoids_pairwise_comparison_of_identical_uploads(
    spark, source_with
):
    ids = range(100_000)
    source = source_with(
        bronze_scans=[scan(n) for n in ids],
        bronze_networks=[network(n, n) for n in ids],
    )
    resend_counts = resent_scans(spark, source).groupBy("original_scan_id").count()
    assert collect_rows(resend_counts) == [(0, len(ids) - 1)]


def test_rssi_shift_of_exactly_10_db_triggers_alert(spark, source_with):
    rssi_values = [-55, -55, -54, -65, -65, -64]
    readings = [
        network(n, n, rssi=rssi, received_at=at("10:00" if n < 3 else "15:00"))
        for n, rssi in enumerate(rssi_values)
    ]
    source = source_with(
        bronze_scans=[scan(n) for n in range(6)], bronze_networks=readings
    )
    assert collect_rows(rssi_shift_alerts(spark, source), "window_start") == [
        (at("15:00"),)
    ]


def test_triage_excludes_labels_created_at_window_end(spark, source_with):
    source = source_with(
        bronze_networks=[network(1, bssid="A"), network(2, bssid="B")],
        ap_labels=[(1, " a", True, at("12:29:59.999999")), (2, "b", True, at("12:30"))],
    )
    verdicts = collect_rows(twin_alert_triage(spark, source), "bssid", "verdict")
    assert verdicts == [("A", "rogue"), ("B", "unreviewed")]


def test_lookalike_ssids_detects_suffix_differences_in_long_ssids(spark, source_with):
    prefix = "😀" * 2000
    ssids = [prefix, f"{prefix}a", f"{prefix}A", f"{prefix}bc"]
    source = source_with(
        bronze_networks=[network(n, 1, s, str(n)) for n, s in enumerate(ssids)]
    )
    assert collect_rows(lookalike_ssids(spark, source)) == [
        (prefix, f"{prefix}A", "edit", 1),
        (prefix, f"{prefix}a", "edit", 1),
        (f"{prefix}A", f"{prefix}a", "case", 1),
    ]


def test_downgrade_twins_avoids_pairwise_join_on_resent_beacon_flood(
    spark, source_with
):
    ap_count = 60_000
    readings = [
        network(
            n,
            n // ap_count,
            bssid=str(n % ap_count),
            encryption="OPEN" if n % 2 else "WPA2",
        )
        for n in range(2 * ap_count)
    ]
    evil_twins = encryption_downgrade_twins(
        spark, source_with(bronze_networks=readings)
    )
    counts = evil_twins.groupBy("scan_count", "rival_count").count()
    assert collect_rows(counts) == [(2, ap_count // 2, ap_count // 2)]


def test_reverting_to_earlier_config_starts_new_version(spark, source_with):
    configs = [("08:00", 1), ("10:00", 1), ("11:00", None), ("12:00", 1)]
    readings = [
        network(n, n, channel=c, received_at=at(t)) for n, (t, c) in enumerate(configs)
    ]
    history = ap_config_history(spark, source_with(bronze_networks=readings))
    assert collect_rows(history, "version", "channel", "valid_to", "window_count") == [
        (1, 1, at("11:00"), 2),
        (2, None, at("12:00"), 1),
        (3, 1, None, 1),
    ]


def test_no_aps_count_as_churned_after_day_without_readings(spark, source_with):
    bssid_days = [("A", 1), ("B", 2), ("A", 4)]
    readings = [
        network(n, n, bssid=bssid, received_at=at("12:00", day))
        for n, (bssid, day) in enumerate(bssid_days)
    ]
    churn = collect_rows(ap_churn_daily(spark, source_with(bronze_networks=readings)))
    assert [row[1:] for row in churn] == [(1, 1, 0, 0), (1, 1, 0, 1), (1, 0, 1, 0)]


def test_scans_without_readings_count_as_misses(spark, source_with):
    source = source_with(
        bronze_scans=[scan(n) for n in range(8)],
        bronze_networks=[network(n, n) for n in (1, 2, 6)],
    )
    assert [row[2:] for row in collect_rows(ap_availability(spark, source))] == [
        (3, 6, 0.5, 3)
    ]


def test_channel_load_counts_distinct_aps_within_four_channels(spark, source_with):
    ap_channels = [("A", 1), ("a", 2), ("B", 5), ("C", 10)]
    readings = [
        network(n, bssid=bssid, channel=c) for n, (bssid, c) in enumerate(ap_channels)
    ]
    load = channel_load(
        spark, source_with(bronze_scans=[scan(1)], bronze_networks=readings)
    )
    assert collect_rows(load, "channel", "overlapping_ap_count") == [
        (1, 2),
        (2, 2),
        (5, 2),
        (10, 1),
    ]


def test_hidden_ap_is_not_grouped_with_ssid_equal_to_its_bssid(spark, source_with):
    ap_ssids = [("A", None), ("B", "A"), ("B", "cafe"), ("C", "cafe")]
    readings = [network(n, n, ssid, bssid) for n, (bssid, ssid) in enumerate(ap_ssids)]
    families = network_families(spark, source_with(bronze_networks=readings))
    assert collect_rows(families) == [
        ("A", "A", 1, 0),
        ("B", "B", 2, 2),
        ("C", "B", 2, 2),
    ]
