"""Individual refresh stages exposed as queries, for debugging how a row was produced."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import radio
from beaconlake.functions.clock import parse_iso
from beaconlake.lake import Lake
from beaconlake.operators.sequences import id_bucket, with_row_number
from beaconlake.plans import archive, gold
from beaconlake.plans.documents import union_by_kind, explode_entries
from beaconlake.plans.silver import NETWORKS, STATIONS, ReadingKind
from beaconlake.schemas import NETWORK_FIELDS, STATION_FIELDS
from beaconlake.settings import resolve_time_setting
from beaconlake.sources.inputs import read_bronze, read_input
from beaconlake.sources.json_archive import JsonArchive
from beaconlake.sources.scratch import resolve_output_folder


def rank_readings(kind: ReadingKind, bronze: DataFrame) -> DataFrame:
    """Rank distinct valid readings per scan and raw address as `row_num`, then normalize them."""
    bucket = F.struct(
        (-F.col("rssi")).alias("weakness"), id_bucket(bronze, "id").alias("ids")
    )
    candidates = kind.valid(bronze).distinct()
    ranked = with_row_number(
        candidates, ["scan_id", kind.address], radio.rssi_desc_order(), bucket
    )
    return kind.normalize(ranked.withColumnRenamed("position", "row_num"))


def networks_valid(spark: SparkSession, source: str) -> DataFrame:
    """Return raw access-point readings that have an address and a valid RSSI."""
    return NETWORKS.valid(read_input(spark, source, "bronze_networks"))


def networks_normalized(spark: SparkSession, source: str) -> DataFrame:
    """Return valid, normalized access-point readings without deduplication."""
    return NETWORKS.sightings(read_input(spark, source, "bronze_networks"))


def networks_ranked(spark: SparkSession, source: str) -> DataFrame:
    """Rank access-point readings per scan and raw address; silver keeps rank 1."""
    return rank_readings(NETWORKS, read_input(spark, source, "bronze_networks"))


def stations_valid(spark: SparkSession, source: str) -> DataFrame:
    """Return raw client readings that have a valid RSSI and a non-broadcast address."""
    return STATIONS.valid(read_input(spark, source, "bronze_stations"))


def stations_ranked(spark: SparkSession, source: str) -> DataFrame:
    """Rank client readings per scan and raw address; silver keeps rank 1."""
    return rank_readings(STATIONS, read_input(spark, source, "bronze_stations"))


def networks_windowed(spark: SparkSession, source: str) -> DataFrame:
    """Assign each silver access-point reading to its half-hour window."""
    return gold.with_window(Lake(spark, source).networks)


def ap_window_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute signal statistics per access point and half hour, before evil-twin detection."""
    return gold.compute_window_stats(Lake(spark, source).networks)


def ssid_bssid_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the exact number of distinct BSSIDs per SSID and half-hour window."""
    return gold.count_bssids_per_ssid(networks_windowed(spark, source))


def recent_scans(
    spark: SparkSession, source: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the scans that a run at `as_of` would archive, newest first."""
    is_recent = archive.is_recent(resolve_time_setting("as_of", as_of))
    scans = read_input(spark, source, "bronze_scans").filter(is_recent)
    return archive.deduplicate_scans(scans).orderBy(F.desc("received_at"), "scan_id")


def scan_network_lists(spark: SparkSession, source: str) -> DataFrame:
    """Collect each scan's distinct raw access-point readings into a sorted array."""
    readings = read_input(spark, source, "bronze_networks")
    return archive.collect_readings(readings, NETWORK_FIELDS, "networks")


def scan_station_lists(spark: SparkSession, source: str) -> DataFrame:
    """Collect each scan's distinct raw client readings into a sorted array."""
    readings = read_input(spark, source, "bronze_stations")
    return archive.collect_readings(readings, STATION_FIELDS, "stations")


def archive_roundtrip(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Archive all history as JSON and list every scan and reading that can be read back."""
    json_archive = JsonArchive(spark, resolve_output_folder(spark, destination))
    keys = archive.archive_history(read_bronze(spark, source), json_archive).keys
    documents = json_archive.read(keys).withColumn(
        "received_at", parse_iso("received_at")
    )
    scan_columns = ["scan_id", "device_id", "received_at"]
    return union_by_kind(
        "scan_id",
        scan=documents.select(scan_columns),
        network=explode_entries(documents, "networks", scan_columns),
        station=explode_entries(documents, "stations", scan_columns),
    )
