"""Test reports against small, hand-computed cases covering ties, nulls and boundary values."""

import json

from beaconlake.access_points.history import hidden_ssid_resolution
from beaconlake.plans.restore import archive_audit
from beaconlake.quality.accounting import gold_refresh_changes, silver_rejects
from beaconlake.quality.uploads import late_arrival_report
from beaconlake.security.impostors import new_twin_bssids
from beaconlake.security.spoofing import beacon_flood_scans
from beaconlake.security.twins import evil_twin_episodes
from beaconlake.security.verdicts import stations_near_rogues
from beaconlake.stations.journeys import station_movements
from tests.comparison import collect_rows
from tests.rows import NOON, at, network, scan, make_station_row


def test_rejects_get_first_matching_reason(spark, source_with):
    source = source_with(
        bronze_networks=[
            *(
                network(2, None, rssi=0),
                network(2, None, rssi=0),
                network(1, None, rssi=0),
            ),
            *(network(3, rssi=-120), network(4, rssi=-121), network(5, rssi=None)),
            *(network(6, bssid="", rssi=1), network(7, bssid=" ")),
        ],
        bronze_stations=[
            make_station_row(1, mac=" ff:ff:ff:ff:ff:ff"),
            make_station_row(2, mac=None),
        ],
    )
    assert collect_rows(
        silver_rejects(spark, source), "source", "id", "reason", "kept_id"
    ) == [
        ("networks", 2, "superseded", 1),
        ("networks", 4, "bad_rssi", None),
        ("networks", 5, "bad_rssi", None),
        ("networks", 6, "missing_address", None),
        ("stations", 1, "broadcast", None),
        ("stations", 2, "missing_address", None),
    ]


def test_archive_audit_breaks_timestamp_ties_by_path_and_skips_corrupt_files(
    spark, source_with
):
    def make_archive_row(path: str, time_str: str, *scan_ids: str | None) -> tuple:
        return (
            path,
            "north",
            at(time_str),
            json.dumps([{"scan_id": value} for value in scan_ids]),
        )

    # Synthetic file with intentionally truncated JSON.
    corrupt_file = "d", "north", at("11:00"), '[{"scan_id": "2"'
    files = [
        make_archive_row("b", "10:00", "1", None),
        make_archive_row("a", "10:00", "1", "1", None),
        make_archive_row("c", "10:30"),
    ]
    source = source_with(
        archive_objects=[
            *files,
            corrupt_file,
            make_archive_row("e", "11:00:01.900", "1", "2"),
        ]
    )
    assert collect_rows(archive_audit(spark, source).drop("bucket")) == [
        ("a", True, 3, 0, None),
        ("b", True, 2, 1, 0),
        ("c", True, 0, 0, 0),
        ("d", False, None, None, None),
        ("e", True, 2, 1, 1),
    ]


def test_lag_of_exactly_30_minutes_is_not_late(spark, source_with):
    times = ["12:30", "12:30", "12:30:00.000001", "11:59:59"]
    source = source_with(
        bronze_scans=[scan(1, None), scan(1, None), scan(2), scan(3, received_at=None)],
        bronze_networks=[
            *(network(n, received_at=at(time)) for n, time in enumerate(times)),
            *(network(7, received_at=None), network(8, 3), network(9, 99)),
        ],
        bronze_stations=[
            make_station_row(n, 2, received_at=NOON if n else at("12:01"))
            for n in range(100)
        ],
    )
    assert collect_rows(late_arrival_report(spark, source)) == [
        ("networks", None, 4, 4, 1, 1800.000001, 1800.000001),
        ("stations", "hall", 100, 0, 0, 60.0, 0.0),
    ]


def test_late_reading_winning_tiebreak_removes_gold_row_and_clears_twin_flag(
    spark, source_with
):
    before_cutoff = at("23:59:59", day=8)
    cutoff = at("00:00", day=9)
    window_start = at("23:30", day=8)
    source = source_with(
        bronze_networks=[
            *(
                network(5, bssid="A", received_at=before_cutoff),
                network(6, bssid="B", received_at=before_cutoff),
            ),
            *(
                network(4, bssid="B", received_at=cutoff),
                network(7, bssid="C", received_at=None),
            ),
            network(8, ssid=None, bssid="D", received_at=before_cutoff),
        ]
    )
    changes_df = gold_refresh_changes(spark, source, cutoff).drop(
        "ssid", "encryption", "channel"
    )
    assert collect_rows(changes_df) == [
        ("A", window_start, "changed", 1, 1, True, False),
        ("B", window_start, "removed", 1, None, True, None),
        ("B", cutoff, "added", None, 1, None, False),
        ("C", None, "added", None, 1, None, False),
    ]


def test_evil_twin_episode_spans_midnight_and_ends_at_window_without_twin(
    spark, source_with
):
    readings = [
        *((at("23:30", day=9), "A"), (at("23:59:59", day=9), "B")),
        *(
            (at("00:00"), "A"),
            (at("00:00"), " "),
            (at("00:30"), "A"),
            (at("00:31"), "a"),
        ),
        *((at("01:00"), "A"), (at("01:00"), "B"), (None, "C"), (None, "D")),
    ]
    networks = [
        network(n, n, "cafe", bssid, received_at=time)
        for n, (time, bssid) in enumerate(readings)
    ]
    assert collect_rows(
        evil_twin_episodes(spark, source_with(bronze_networks=networks))
    ) == [
        ("cafe", at("23:30", day=9), at("00:30"), 2, 2, 3),
        ("cafe", at("01:00"), at("01:30"), 1, 2, 2),
    ]


def test_new_bssid_is_twin_when_first_seen_at_least_one_day_after_original(
    spark, source_with
):
    original_first_seen = at("12:00", day=9)
    source = source_with(
        bronze_scans=[scan(1), scan(2, None)],
        bronze_networks=[
            network(1, bssid="BB:BB:BB:01", received_at=original_first_seen),
            network(2, bssid="AA:AA:AA:01", received_at=original_first_seen),
            network(3, bssid="AA:AA:AA:02", encryption=None),
            network(4, bssid="CC:CC:CC:01", received_at=at("11:59:59.999999")),
            network(5, bssid="BB:BB:BB:02", encryption=" open"),
            network(6, 2, bssid="DD:DD:DD:01"),
        ],
    )
    assert collect_rows(new_twin_bssids(spark, source)) == [
        (
            "hall",
            "cafe",
            "AA:AA:AA:02",
            NOON,
            NOON,
            "AA:AA:AA:01",
            original_first_seen,
            True,
            False,
        ),
        (
            "hall",
            "cafe",
            "BB:BB:BB:02",
            NOON,
            NOON,
            "AA:AA:AA:01",
            original_first_seen,
            False,
            True,
        ),
    ]


def test_beacon_flood_requires_more_than_three_times_median_bssid_count(
    spark, source_with
):
    bssid_counts = [1, 1, 1, 3, 6, 7]
    source = source_with(
        bronze_scans=[*map(scan, range(5)), scan(5, received_at=None), scan(6)],
        bronze_networks=[
            network(10 * scan_id + n, scan_id, bssid=f"A{n}")
            for scan_id, bssid_count in enumerate(bssid_counts)
            for n in range(bssid_count)
        ],
    )
    assert collect_rows(beacon_flood_scans(spark, source)) == [
        (5, "hall", None, 7, 2.0, 1)
    ]


def test_station_movement_spans_at_most_three_slots_and_breaks_ties_by_lowest_id(
    spark, source_with
):
    sensors = ["lab", "hall", None, "hall", "yard", "lab"]
    times = ["12:00", "12:09", "12:10", "12:39:59", "13:10", "13:20"]
    source = source_with(
        bronze_scans=[scan(n, sensor) for n, sensor in enumerate(sensors)],
        bronze_stations=[
            make_station_row(n, n, received_at=at(time)) for n, time in enumerate(times)
        ],
    )
    assert collect_rows(station_movements(spark, source)) == [
        ("lab", "hall", 1, 1, 1.0),
        ("yard", "lab", 1, 1, 1.0),
    ]


def test_only_stations_on_same_channel_as_currently_labeled_rogue_are_exposed(
    spark, source_with
):
    source = source_with(
        ap_labels=[
            *(
                (1, "r", False, NOON),
                (2, " r ", True, NOON),
                (3, "R", None, at("13:00")),
            ),
            *((4, "C", True, NOON), (5, "C", False, at("12:01"))),
        ],
        bronze_networks=[
            *(
                network(1, bssid="R"),
                network(2, bssid="C"),
                network(3, 2, bssid="R", channel=None),
            )
        ],
        bronze_stations=[
            *(
                make_station_row(1, mac="M"),
                make_station_row(2, mac="N", received_at=None),
            ),
            *(
                make_station_row(3, mac="O", channel=7),
                make_station_row(4, 2, mac="P", channel=None),
            ),
        ],
    )
    assert collect_rows(stations_near_rogues(spark, source)) == [
        ("R", "M", 1, NOON, NOON),
        ("R", "N", 1, None, None),
    ]


def test_hidden_ssid_resolves_to_name_seen_at_same_timestamp_but_not_later(
    spark, source_with
):
    source = source_with(
        bronze_networks=[
            network(1, 1, None, received_at=at("11:59:59.999999")),
            *(network(2, 2, "  "), network(3, 3, "zoo"), network(4, 4, "bar")),
            *(
                network(5, 5, "later", received_at=at("12:01")),
                network(6, 6, "", received_at=None),
            ),
        ]
    )
    assert collect_rows(
        hidden_ssid_resolution(spark, source), "id", "resolved_ssid", "named_at"
    ) == [
        (1, None, None),
        (2, "bar", NOON),
    ]
