"""Tests that bound shuffle bytes per reading and rows per task."""

from datetime import timedelta
from hashlib import md5

import pytest
from pyspark.sql import functions as F
from beaconlake.models.anomalies import ap_anomaly_scores
from beaconlake.plans.archive import scan_archive_backfill
from beaconlake.plans.gold import compute_network_metrics
from beaconlake.plans.publishing import Layer, refresh_layer
from beaconlake.plans.silver import NETWORKS
from beaconlake.plans.stages import archive_roundtrip
from beaconlake.plans.views import gold_table_roundtrip
from beaconlake.quality.invariants import layer_invariants
from beaconlake.quality.uploads import bronze_link_audit
from beaconlake.sensors.health import sensor_health_daily
from beaconlake.sensors.layout import approx_similar_scans
from beaconlake.sources.filesystem import write_parquet
from beaconlake.sources.inputs import read_bronze
from beaconlake.sources.tables import Table
from beaconlake.streaming import occupancy
from tests.comparison import collect_rows
from tests.rows import at, make_df, network, scan, make_station_row
from tests.traffic import JobMetrics, measure_job_metrics

SCANS, HEARD = 2000, 10
READINGS = SCANS * HEARD


@pytest.fixture(scope="module")
def fleet(source_with) -> str:
    """Create a synthetic source of 200 sensors, in pairs that observe the same few addresses."""

    def make_address(scan_id: int, position: int) -> str:
        return md5(f"{scan_id % 100}/{position}".encode()).hexdigest()

    times = [at("12:00") + timedelta(seconds=n) for n in range(SCANS)]
    readings = [
        (n, make_address(n, position))
        for n in range(SCANS)
        for position in range(HEARD)
    ]
    return source_with(
        bronze_scans=[scan(n, f"sensor-{n % 200}", times[n]) for n in range(SCANS)],
        bronze_networks=[
            network(id, n, address[::-1], address, received_at=times[n])
            for id, (n, address) in enumerate(readings)
        ],
        bronze_stations=[
            make_station_row(id, n, address, received_at=times[n])
            for id, (n, address) in enumerate(readings)
        ],
    )


@pytest.fixture(scope="module")
def chains(source_with) -> str:
    """Create a synthetic source of 500 APs sharing five SSIDs, each observed every 30 minutes."""

    def make_reading(id: int) -> tuple:
        scan_id, ap_index = divmod(id, 500)
        address = md5(bytes(ap_index)).hexdigest()
        time = at("00:00") + timedelta(minutes=30 * scan_id)
        return network(id, scan_id, f"chain-{ap_index % 5}", address, received_at=time)

    return source_with(bronze_networks=list(map(make_reading, range(READINGS))))


@pytest.fixture
def measure(spark, tmp_path_factory):
    """Yield a function that runs a job and returns its shuffle metrics.

    The broadcast threshold is lowered to simulate tables that are too large to broadcast.
    """

    def measure_job(job, *args) -> JobMetrics:
        def run_job():
            job(spark, *args).write.format("noop").mode("overwrite").save()

        return measure_job_metrics(spark, tmp_path_factory.mktemp("log"), run_job)

    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "2k")
    yield measure_job
    spark.conf.set(conf_key, original_threshold)


def test_ssids_with_single_bssid_are_not_shuffled_for_counting(spark, measure, fleet):
    networks = NETWORKS.sightings(read_bronze(spark, fleet).networks)
    assert (
        measure(lambda _: compute_network_metrics(networks)).shuffled_bytes
        < 15 * READINGS
    )


def test_similar_scans_are_verified_without_exploding_addresses(measure, fleet):
    metrics = measure(approx_similar_scans, fleet)
    assert metrics.shuffled_bytes < 350 * READINGS


def test_publishing_silver_shuffles_only_duplicate_readings(measure, fleet):
    metrics = measure(gold_table_roundtrip, fleet)
    assert metrics.shuffled_bytes < 150 * READINGS


def test_archiving_full_history_shuffles_each_reading_once(measure, fleet):
    metrics = measure(archive_roundtrip, fleet)
    assert metrics.shuffled_bytes < 200 * READINGS


def test_silver_refresh_shuffles_only_duplicate_readings(
    spark, measure, fleet, tmp_path, destination
):
    spark.sql(f"CREATE DATABASE measured_layers LOCATION '{tmp_path}/catalog'")
    metrics = measure(
        refresh_layer, Layer.SILVER, "measured_layers", destination, fleet
    )
    assert metrics.shuffled_bytes < 60 * READINGS


def test_gold_refresh_counts_bssids_per_ssid_in_one_shuffle(
    spark, measure, chains, tmp_path, destination
):
    spark.sql(f"CREATE DATABASE measured_gold LOCATION '{tmp_path}/catalog'")
    refresh_layer(spark, Layer.SILVER, "measured_gold", destination, chains)
    metrics = measure(refresh_layer, Layer.GOLD, "measured_gold", destination)
    assert metrics.shuffled_bytes < 20 * READINGS


def test_write_parquet_stores_repeated_high_cardinality_addresses_compactly(
    spark, tmp_path
):
    address = F.md5((F.col("id") % 80_000).cast("string")).alias("address")
    write_parquet(
        spark.range(800_000, numPartitions=1).select(address), f"{tmp_path}/rows"
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("rows/*.parquet"))
        < 6 * 800_000
    )


def test_backfill_nests_readings_with_bounded_task_size(measure, fleet, monkeypatch):
    monkeypatch.setattr("beaconlake.operators.joins.ROWS_PER_TASK", READINGS // 10)
    assert measure(scan_archive_backfill, fleet).most_rows_in_a_task < READINGS / 5


def test_occupancy_counts_clients_per_window_with_bounded_task_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("beaconlake.operators.joins.ROWS_PER_TASK", 100)
    occupants = Table(spark, str(tmp_path), occupancy.SLOT_OCCUPANTS)
    clients = [("hall", at("12:00"), str(n), -50) for n in range(5000)]
    occupants_df = occupants.replace(make_df(spark, occupants.layout.schema, clients))
    windows = occupants_df.select(
        "device_id", F.col("slot").alias("window_start")
    ).distinct()
    counts = occupancy._count_occupants(occupants, windows)
    (log_dir := tmp_path / "log").mkdir()
    assert (
        measure_job_metrics(spark, log_dir, counts.collect).most_rows_in_a_task < 1000
    )
    assert collect_rows(counts, "station_count") == [(5000,)]


def test_anomaly_scores_count_each_link_in_one_shuffle(measure, fleet):
    metrics = measure(ap_anomaly_scores, fleet)
    assert metrics.shuffled_bytes < 210 * READINGS


def test_invariants_compute_silver_once(measure, fleet):
    metrics = measure(layer_invariants, fleet)
    assert metrics.shuffled_bytes < 150 * READINGS


@pytest.fixture
def crowd(source_with, monkeypatch) -> str:
    """Create a skewed source whose single scan has enough readings to fill 20 tasks."""
    monkeypatch.setattr("beaconlake.operators.joins.ROWS_PER_TASK", READINGS // 20)
    return source_with(
        bronze_scans=[scan(1)], bronze_networks=list(map(network, range(READINGS)))
    )


def test_link_audit_finds_duplicates_with_bounded_task_size(measure, crowd):
    metrics = measure(bronze_link_audit, crowd)
    assert metrics.most_rows_in_a_task < READINGS / 5


def test_sensor_health_finds_duplicates_with_bounded_task_size(measure, crowd):
    metrics = measure(sensor_health_daily, crowd)
    assert metrics.most_rows_in_a_task < READINGS / 5
