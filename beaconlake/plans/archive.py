"""Jobs that archive raw scans as nested JSON documents.

Each document contains a scan and the distinct access points and client devices it detected, exactly
as received. Readings with no matching scan are not archived.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null
from beaconlake.functions.clock import (
    HALF_HOUR,
    seconds_interval,
    half_hour,
    timestamp_ntz_lit,
    iso_text,
    wall_clock,
)
from beaconlake.operators.nesting import with_lists
from beaconlake.operators.ranges import build_range_filter
from beaconlake.schemas import NETWORK_FIELDS, STATION_FIELDS
from beaconlake.settings import require_settings, resolve_time_setting
from beaconlake.sources.inputs import Bronze, read_bronze
from beaconlake.sources.json_archive import (
    JsonArchive,
    Stored,
    archive_key,
    archive_key_of,
    by_key,
    spread_of,
)
from beaconlake.sources.scratch import resolve_output_folder

PROBED_RANGES = 32

log = logging.getLogger(__name__)


def deduplicate_scans(scans_df: DataFrame) -> DataFrame:
    """Return distinct scans, with `id` renamed to `scan_id` to match the readings' join key."""
    return scans_df.select(
        F.col("id").alias("scan_id"), "device_id", "received_at"
    ).distinct()


def is_recent(as_of: datetime) -> Column:
    """Return a predicate for rows received from half an hour before `as_of` onwards.

    There is no upper bound, so a delayed run does not miss new rows.
    """
    return wall_clock("received_at") >= timestamp_ntz_lit(as_of) - seconds_interval(
        HALF_HOUR
    )


def collect_readings(
    readings_df: DataFrame, fields: Sequence[str], output_col: str
) -> DataFrame:
    """Collect each scan's distinct readings into a sorted array.

    Duplicates are dropped before the shuffle, so a task buffers no more than the array it returns.
    """
    entries = F.sort_array(F.collect_set(F.struct(*fields)))
    return (
        readings_df.filter(all_not_null("scan_id"))
        .groupBy("scan_id")
        .agg(entries.alias(output_col))
    )


def nest_readings(
    scans_df: DataFrame, networks_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Add non-null `networks` and `stations` arrays to deduplicated scans.

    Each reading is shuffled once, and the output is range-partitioned by scan id.
    """
    return with_lists(
        scans_df,
        "scan_id",
        networks_df.select("scan_id", F.struct(*NETWORK_FIELDS).alias("networks")),
        stations_df.select("scan_id", F.struct(*STATION_FIELDS).alias("stations")),
    )


def to_archive_documents(nested_df: DataFrame, key: Column) -> DataFrame:
    """Convert nested scans to the archive schema, with the id and timestamp as strings."""
    return nested_df.select(
        key.alias("archive_key"),
        F.col("scan_id").cast("string"),
        "device_id",
        iso_text("received_at").alias("received_at"),
        "networks",
        "stations",
    )


def window_end_key() -> Column:
    """Return the archive key for the end of a scan's half-hour window, matching an on-time run."""
    return archive_key_of(half_hour() + seconds_interval(HALF_HOUR))


def archive_recent(bronze: Bronze, archive: JsonArchive, as_of: datetime) -> int:
    """Archive recent scans under the key for `as_of` and return the number archived."""
    recent_df = bronze.scans.filter(is_recent(as_of))
    # The id ranges are pushed down to the file scan or database, which skips most of the history.
    in_range = build_range_filter(
        recent_df.select(F.col("id").alias("scan_id")), "scan_id"
    )
    nested_df = nest_readings(
        deduplicate_scans(recent_df),
        bronze.networks.filter(in_range),
        bronze.stations.filter(in_range),
    )
    key = archive_key(as_of)
    scan_count = archive.write(to_archive_documents(nested_df, F.lit(key))).documents
    log.info("archived %d scans under %s", scan_count, key)
    return scan_count


def archive_history(bronze: Bronze, archive: JsonArchive) -> Stored:
    """Archive every scan with a non-null timestamp under its window-end key."""
    scans_df = deduplicate_scans(bronze.scans.filter(all_not_null("received_at")))
    documents_df = to_archive_documents(
        nest_readings(scans_df, bronze.networks, bronze.stations), window_end_key()
    )
    # Documents are range-partitioned by id. The scans alone show whether a range spans many keys.
    scan_keys_df = scans_df.select("scan_id", window_end_key().alias("archive_key"))
    key_distribution = spread_of(
        scan_keys_df.repartitionByRange(PROBED_RANGES, "scan_id")
    )
    partitioned_df = (
        by_key(documents_df) if key_distribution.is_scattered else documents_df
    )
    write_result = archive.compressing(
        archive.compresses or key_distribution.is_bulk
    ).write(partitioned_df)
    log.info("archived %d scans", write_result.documents)
    return write_result


def run_archive(
    spark: SparkSession, source: str, destination: str, as_of: datetime
) -> DataFrame:
    """Archive recent scans from a source folder, then read back and return the documents."""
    require_settings(source=source, destination=destination, as_of=as_of)
    archive = JsonArchive(spark, destination)
    archive_recent(read_bronze(spark, source), archive, as_of)
    return archive.read([archive_key(as_of)])


def scan_archive(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Archive the last half hour of scans under a timestamped key and return the stored documents.

    Scans from half an hour before `as_of` onwards are written under the key for `as_of`. A rerun
    overwrites that key, and nothing is written if there are no such scans.
    """
    archive_root = resolve_output_folder(spark) if destination is None else destination
    return run_archive(
        spark, source, archive_root, resolve_time_setting("as_of", as_of)
    )


def scan_archive_backfill(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Backfill the archive with each scan under exactly one key and return a summary per document.

    Delayed scheduled runs can overlap or leave gaps. In a backfill, the key depends only on the scan.
    """
    archive = JsonArchive(spark, resolve_output_folder(spark, destination))
    write_result = archive_history(read_bronze(spark, source), archive)
    return archive.read(write_result.keys).select(
        "archive_key",
        "scan_id",
        "device_id",
        F.size("networks").cast("bigint").alias("network_count"),
        F.size("stations").cast("bigint").alias("station_count"),
    )
