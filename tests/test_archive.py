"""Tests for writing the JSON archive and restoring from archived files."""

import json
import logging
from pathlib import Path

import pytest

from beaconlake.plans import restore
from beaconlake.plans.archive import run_archive, scan_archive_backfill
from beaconlake.settings import MissingSettingsError
from beaconlake.sources.tables import Table
from tests.comparison import collect_rows
from tests.rows import AP, at, network, scan


def read_stored_documents(root: str, key: str) -> list[dict]:
    files = sorted(Path(root, key).glob("*.json"))
    return [
        json.loads(line)
        for file in files
        for line in file.read_text("utf-8").splitlines()
    ]


def list_stored_keys(root: str) -> list[str]:
    return sorted(
        str(path.relative_to(root)) for path in Path(root).glob("[0-9]*/*/*/*")
    )


def test_documents_are_raw_complete_and_newest_first(
    spark, source_with, destination, caplog
):
    source = source_with(
        bronze_scans=[
            scan(1, received_at=at("17:29:59.999999")),
            scan(2, received_at=at("17:30")),
            scan(2, received_at=at("17:30")),
            scan(3, None, at("18:05:00.250")),
            scan(4, received_at=None),
        ],
        bronze_networks=[
            network(1, 2, ssid=" café", rssi=7),
            network(2, 2, ssid=" café", rssi=7),
            network(3, 2, ssid=None, rssi=None),
            network(4, scan_id=99),
        ],
    )
    with caplog.at_level(logging.INFO, "beaconlake"):
        run_archive(spark, source, destination, at("18:00"))

    common_fields = {"bssid": AP, "channel": 6, "encryption": "WPA2"}
    newest, oldest = read_stored_documents(destination, "2025/03/10/18-00.json")
    assert newest == {
        "scan_id": "3",
        "device_id": None,
        "received_at": "2025-03-10T18:05:00.250000",
        "networks": [],
        "stations": [],
    }
    assert oldest["received_at"] == "2025-03-10T17:30:00"
    assert oldest["networks"] == [
        {"rssi": None, "ssid": None, **common_fields},
        {"rssi": 7, "ssid": " café", **common_fields},
    ]
    assert "archived 2 scans" in caplog.text


def test_nothing_is_written_without_recent_scans(spark, source_with, destination):
    assert run_archive(
        spark, source_with(bronze_scans=[scan(1)]), destination, at("18:00")
    ).isEmpty()
    assert list(Path(destination).iterdir()) == []


def test_backfill_after_late_run_returns_no_duplicates(spark, source_with, destination):
    source = source_with(bronze_scans=[scan(1, received_at=at("17:45"))])
    run_archive(spark, source, destination, at("18:03"))
    backfilled = scan_archive_backfill(spark, source, destination)
    assert collect_rows(backfilled, "archive_key", "scan_id") == [
        ("2025/03/10/18-00.json", "1")
    ]
    assert list_stored_keys(destination) == [
        "2025/03/10/18-00.json",
        "2025/03/10/18-03.json",
    ]


def test_fails_fast_and_reports_missing_settings():
    with pytest.raises(MissingSettingsError, match="source, destination"):
        run_archive(None, "", None, at("18:00"))


def test_backfill_partitions_scans_by_next_half_hour(spark, source_with, destination):
    times = [at("17:30"), at("17:59:59.5"), at("17:59:59"), at("23:45"), None]
    scans = [scan(n, received_at=time) for n, time in enumerate(times)]
    scan_archive_backfill(spark, source_with(bronze_scans=scans), destination)
    assert list_stored_keys(destination) == [
        "2025/03/10/18-00.json",
        "2025/03/11/00-00.json",
    ]
    documents = read_stored_documents(destination, "2025/03/10/18-00.json")
    assert [document["scan_id"] for document in documents] == ["1", "2", "0"]


def test_restore_keeps_latest_version_and_quarantines_invalid_records(
    spark, tmp_path, destination
):
    # Synthetic archive files; the last one is intentionally truncated.
    file_contents = {
        "10-00.json": json.dumps(
            [{"scan_id": "1", "networks": []}, {"device_id": "hall"}]
        ),
        "10-20.json": json.dumps(
            [{"scan_id": "1", "networks": [{"ssid": "café"}]}], indent=2
        ),
        "10-50.json": '[{"scan_id": "1"}, {"scan_id": "2"',
    }
    day_dir = tmp_path / "archive/north/2025/03/02"
    day_dir.mkdir(parents=True)
    for name, content in file_contents.items():
        (day_dir / name).write_text(content)

    restored = restore.restore_files(spark, str(tmp_path / "archive"), destination)
    assert collect_rows(restored, "kind", "position", "ssid") == [
        ("network", 1, "café"),
        ("scan", 0, None),
    ]
    quarantine = Table(spark, destination, restore.ARCHIVE_QUARANTINE).read()
    assert collect_rows(quarantine, "object_path", "reason", "content") == [
        ("north/2025/03/02/10-00.json", "missing_scan_id", '{"device_id":"hall"}'),
        (
            "north/2025/03/02/10-50.json",
            "unreadable_object",
            file_contents["10-50.json"],
        ),
    ]


def test_archive_restore_round_trip(spark, source_with, tmp_path, destination):
    archive_dir = tmp_path / "archive"
    for networks, run_time in (([], "12:10"), ([network(1)], "12:20")):
        source = source_with(bronze_scans=[scan(1)], bronze_networks=networks)
        run_archive(spark, source, str(archive_dir), at(run_time))
    # Add a synthetic JSON line that is intentionally truncated.
    (archive_dir / "2025/03/10/12-20.json/damaged.json").write_text('{"scan_id": "2"\n')

    restored = restore.restore_keys(spark, str(archive_dir), destination)
    assert collect_rows(restored, "scan_id", "kind", "received_at", "address") == [
        ("1", "network", at("12:00"), AP),
        ("1", "scan", at("12:00"), None),
    ]
    quarantine = Table(spark, destination, restore.ARCHIVE_QUARANTINE).read()
    assert collect_rows(quarantine, "reason", "content") == [
        ("unreadable_object", '{"scan_id": "2"')
    ]
