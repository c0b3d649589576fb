"""Tests for ingesting uploads and dumps into the bronze layer."""

import json
from pathlib import Path

import pytest

from beaconlake import schemas
from beaconlake.lake import Lake
from beaconlake.plans.ingest import PayloadLoader, payload_ingest
from beaconlake.plans.silver import silver_networks
from tests.comparison import collect_rows
from tests.faults import InjectedFailure, crashing_before_commit
from tests.rows import AP, NOON, at, make_df, network, scan

UPLOAD = json.dumps(
    {"device_id": "hall", "networks": [{"bssid": AP, "rssi": -40}, {"rssi": "n/a"}]}
)
# Synthetic payload that simulates an interrupted upload.
TRUNCATED_UPLOAD = UPLOAD[:-2]


def test_retry_after_crash_before_log_commit_loads_rows_exactly_once(
    spark, destination
):
    def make_payloads_df(*ids):
        rows = [(n, NOON, TRUNCATED_UPLOAD if n == 3 else UPLOAD) for n in ids]
        return make_df(spark, schemas.SCAN_PAYLOADS, rows)

    loader = PayloadLoader(spark, destination)
    loader.apply(make_payloads_df(1, 1))
    with crashing_before_commit("payload_load_log"), pytest.raises(InjectedFailure):
        loader.apply(make_payloads_df(2, 3))
    loader.apply(make_payloads_df(4))
    loader.apply(make_payloads_df(1, 2, 3))

    assert collect_rows(loader.scans.read(), "id") == [(1,), (2,), (4,)]
    assert collect_rows(loader.networks.read(), "scan_id", "rssi") == [
        (scan_id, rssi) for scan_id in (1, 2, 4) for rssi in (None, -40)
    ]
    assert collect_rows(loader.quarantine.read()) == [(3, NOON, TRUNCATED_UPLOAD)]
    assert collect_rows(loader.read(), "payload_id", "network_count") == [
        (1, 2),
        (2, 2),
        (3, None),
        (4, 2),
    ]


def test_silver_includes_ingested_uploads_and_exported_rows(spark, source_with):
    lake = source_with(bronze_networks=[network(1)], scan_payloads=[(7, NOON, UPLOAD)])
    payload_ingest(spark, lake, lake)
    assert collect_rows(silver_networks(spark, lake), "scan_id", "rssi") == [
        (7 - 2**63, -40),
        (1, -50),
    ]


@pytest.mark.parametrize(
    "loads", [[[5, 5 + 2**40, 5 - 2**63]], [[5], [5 + 2**40], [5 - 2**63]]]
)
def test_payload_ids_differing_only_in_high_bits_do_not_collide(
    spark, destination, loads
):
    loader = PayloadLoader(spark, destination)
    for ids in loads:
        loader.apply(
            make_df(spark, schemas.SCAN_PAYLOADS, [(n, NOON, UPLOAD) for n in ids])
        )
    entries = collect_rows(
        loader.listing().filter("kind = 'network'"), "payload_id", "position"
    )
    assert entries == [
        (n, position) for n in sorted(sum(loads, [])) for position in (1, 2)
    ]


def test_upload_keeps_device_id_when_payload_id_matches_exported_scan_id(
    spark, source_with
):
    lake = source_with(
        bronze_scans=[scan(1, "lab")],
        bronze_networks=[network(1)],
        scan_payloads=[(1, NOON, UPLOAD)],
    )
    payload_ingest(spark, lake, lake)
    readings = collect_rows(Lake(spark, lake).sensor_networks, "device_id", "rssi")
    assert readings == [("hall", -40), ("lab", -50)]
