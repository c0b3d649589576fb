"""Tests for streaming from a landing directory, including restarts and a crash between writes."""

import json
from pathlib import Path

import pytest
from beaconlake.schemas import BRONZE_SCANS, BRONZE_STATIONS, INPUTS
from beaconlake.streaming.presence import PresenceTracker
from beaconlake.streaming.silence import OutageTracker
from tests.comparison import collect_rows
from tests.rows import at, make_df, network, scan, make_station_row


def upload(payload_id: int, *entries: dict) -> tuple:
    networks = [{"ssid": "cafe", "rssi": -60, **entry} for entry in entries]
    return payload_id, at("12:10"), json.dumps({"networks": networks})


def test_late_reading_merges_sessions_across_midnight(spark, destination):
    tracker = PresenceTracker(spark, destination)
    start = at("23:40", day=4)
    middle = at("00:10", day=5)
    end = at("00:40", day=5)
    for times, expected in (
        ([start, end], [(start, start, 1), (end, end, 1)]),
        ([middle], [(start, end, 1)]),
    ):
        tracker.apply(
            make_df(
                spark,
                BRONZE_STATIONS,
                [make_station_row(0, received_at=t) for t in times],
            )
        )
        assert (
            collect_rows(tracker.read(), "first_seen", "last_seen", "scan_count")
            == expected
        )


def test_late_scans_split_shorten_and_cancel_outages(spark, destination):
    tracker = OutageTracker(spark, destination)

    def apply_batch(*scans):
        tracker.apply(
            make_df(
                spark,
                BRONZE_SCANS,
                [scan(0, device_id, at(time)) for device_id, time in scans],
            )
        )
        return collect_rows(
            tracker.read(), "silent_since", "resumed_at", "silent_seconds"
        )

    assert apply_batch(("hall", "10:00"), ("lab", "12:00")) == [
        (at("10:00"), None, 7200)
    ]
    assert apply_batch(("hall", "11:00")) == [
        (at("10:00"), at("11:00"), 3600),
        (at("11:00"), None, 3600),
    ]
    assert apply_batch(("hall", "11:30")) == [(at("10:00"), at("11:00"), 3600)]
    assert apply_batch(("hall", "10:30")) == []
