"""Restore scans from JSON archives, replay gold metrics and audit archive files.

Archive runs overlap, so a scan can appear in several files. The most recently written copy is used
because it includes any late-arriving readings.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake import schemas
from beaconlake.functions import all_not_null
from beaconlake.functions.clock import HALF_HOUR, parse_iso, seconds_between
from beaconlake.functions.json_text import (
    is_json_object,
    is_json_object_array,
    parse_json_as,
)
from beaconlake.operators.joins import skew_aware_join
from beaconlake.operators.ranking import first_row_per_key
from beaconlake.operators.sequences import with_previous_time
from beaconlake.parallel import run_together
from beaconlake.plans.documents import union_by_kind, explode_entries
from beaconlake.plans.gold import compute_network_metrics
from beaconlake.plans.silver import NETWORKS
from beaconlake.settings import require_settings
from beaconlake.sources.inputs import read_input
from beaconlake.sources.json_archive import JsonArchive, read_archive_files
from beaconlake.sources.layouts import TableLayout, by_day
from beaconlake.sources.scratch import materialize, resolve_output_folder
from beaconlake.sources.tables import publish

_SCAN = "scan_id string, device_id string, received_at timestamp_ntz"
_SCAN_COLUMNS = ["scan_id", "device_id", "received_at"]

RESTORED_SCANS = TableLayout("restored_scans", _SCAN, [by_day("received_at")])
RESTORED_NETWORKS = TableLayout(
    "restored_networks",
    f"{_SCAN}, position int, ssid string, bssid string, rssi int, channel int, encryption string",
    [by_day("received_at")],
)
RESTORED_STATIONS = TableLayout(
    "restored_stations",
    f"{_SCAN}, position int, mac string, rssi int, channel int",
    [by_day("received_at")],
)
ARCHIVE_QUARANTINE = TableLayout(
    "archive_quarantine",
    "object_path string, position int, reason string, content string",
)


def parse_archive_objects(objects: DataFrame) -> DataFrame:
    """Parse whole files into documents; a file that is not an array of objects yields one row."""
    json_strings = F.when(
        is_json_object_array("body"), parse_json_as("body", "array<string>")
    )
    exploded = objects.withColumn("texts", json_strings).select(
        "object_path",
        "written_at",
        F.when(F.isnull("texts"), F.col("body")).alias("unreadable"),
        F.posexplode_outer("texts").alias("index", "text"),
    )
    return parse_documents(exploded.withColumn("position", F.col("index") + 1))


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON Lines files into documents; a malformed line does not affect other lines."""
    is_valid_json = is_json_object("line")
    validated = lines.withColumn("text", F.when(is_valid_json, F.col("line")))
    unreadable = F.when(F.isnull("text"), F.col("line"))
    return parse_documents(
        validated.withColumns(
            {"unreadable": unreadable, "position": F.lit(None).cast("int")}
        )
    )


def parse_documents(raw_documents: DataFrame) -> DataFrame:
    """Parse scan documents; invalid ones get a `reason` and keep their raw text in `content`."""
    parsed = raw_documents.withColumn(
        "document", parse_json_as("text", schemas.SCAN_DOCUMENT)
    )
    reason = F.when(all_not_null("unreadable"), "unreadable_object").when(
        all_not_null("text") & F.isnull("document.scan_id"), "missing_scan_id"
    )
    return parsed.select(
        "object_path",
        "written_at",
        "position",
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.coalesce("unreadable", "text")).alias("content"),
        "document.*",
    )


def get_latest_scans(documents: DataFrame) -> DataFrame:
    """Return the most recently written copy of each scan, with `received_at` parsed."""
    latest_first = [F.desc("written_at"), F.desc("object_path"), F.desc("position")]
    latest = first_row_per_key(
        documents.filter(all_not_null("scan_id")), ["scan_id"], latest_first
    )
    return latest.select(
        "scan_id",
        "device_id",
        parse_iso("received_at").alias("received_at"),
        "networks",
        "stations",
    )


def restore(documents: DataFrame, destination: str) -> DataFrame:
    """Write the restored and quarantine tables, then read back and return the restored rows."""
    documents = materialize(documents)
    latest_scans = materialize(get_latest_scans(documents))
    outputs = (
        (latest_scans, RESTORED_SCANS),
        (explode_entries(latest_scans, "networks", _SCAN_COLUMNS), RESTORED_NETWORKS),
        (explode_entries(latest_scans, "stations", _SCAN_COLUMNS), RESTORED_STATIONS),
        (documents.filter(all_not_null("reason")), ARCHIVE_QUARANTINE),
    )
    scans, networks, stations, _ = run_together(
        *(partial(publish, df, destination, layout) for df, layout in outputs)
    )
    return union_by_kind("scan_id", scan=scans, network=networks, station=stations)


def replay_metrics(objects: DataFrame) -> DataFrame:
    """Compute gold metrics for archived scans, using array position in place of the lost row id."""
    entries = explode_entries(
        get_latest_scans(parse_archive_objects(objects)), "networks", _SCAN_COLUMNS
    )
    readings = entries.drop("device_id").withColumnRenamed("position", "id")
    return compute_network_metrics(NETWORKS.clean(readings))


def audit_objects(objects: DataFrame) -> DataFrame:
    """Report whether each file is readable, its duplicate scan count and the time gap before it."""
    scan_ids = F.when(
        is_json_object_array("body"),
        parse_json_as("body", "array<struct<scan_id:string>>")["scan_id"],
    )
    files = materialize(
        objects.select(
            "object_path", "bucket", "written_at", scan_ids.alias("scan_ids")
        )
    )
    file_key = ["object_path", "bucket", "written_at"]

    scan_counts = (
        files.select(*file_key, F.explode(F.array_compact("scan_ids")).alias("scan_id"))
        .groupBy(*file_key, "scan_id")
        .count()
    )
    first_seen_counts = (
        first_row_per_key(
            scan_counts, ["bucket", "scan_id"], ["written_at", "object_path"]
        )
        .groupBy("object_path")
        .agg(F.sum("count").alias("first_copies"))
    )

    readable_files = files.filter(all_not_null("scan_ids")).select(file_key)
    gap_seconds = seconds_between("previous_time", "written_at") - HALF_HOUR
    gaps = (
        with_previous_time(readable_files, ["bucket"], "written_at", "object_path")
        .filter(all_not_null("previous_time"))
        .select(
            "object_path", F.greatest(gap_seconds, F.lit(0)).alias("uncovered_seconds")
        )
    )

    non_null_id_count = F.array_size(F.array_compact("scan_ids"))
    for file_stats in (first_seen_counts, gaps):
        files = skew_aware_join(files, file_stats, ["object_path"], "left")
    return files.select(
        "object_path",
        "bucket",
        all_not_null("scan_ids").alias("is_readable"),
        F.array_size("scan_ids").cast("bigint").alias("document_count"),
        (non_null_id_count - F.zeroifnull("first_copies")).alias("repeated_count"),
        "uncovered_seconds",
    )


def archive_restore(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Restore raw rows from archived files, quarantining corrupt files and documents.

    Returns one row per scan and per array entry, with raw values. Scans are deduplicated by keeping
    the most recently written copy.
    """
    objects = read_input(spark, source, "archive_objects")
    return restore(
        parse_archive_objects(objects), resolve_output_folder(spark, destination)
    )


def restore_files(spark: SparkSession, archive: str, destination: str) -> DataFrame:
    """Restore raw rows from a folder of archived files, `<bucket>/YYYY/MM/DD/HH-MM.json`."""
    require_settings(archive=archive, destination=destination)
    return restore(
        parse_archive_objects(read_archive_files(spark, archive)), destination
    )


def restore_keys(spark: SparkSession, archive: str, destination: str) -> DataFrame:
    """Restore raw rows from an archive written by this library."""
    require_settings(archive=archive, destination=destination)
    return restore(parse_json_lines(JsonArchive(spark, archive).lines()), destination)


def archive_replay_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute gold metrics and evil-twin flags for a period available only in archived files."""
    return replay_metrics(read_input(spark, source, "archive_objects"))


def archive_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit archived files for corruption, duplicates of earlier scans and coverage gaps.

    A file covers the half hour before it was written. `uncovered_seconds` is the gap between that
    window and the previous readable file in the same bucket.
    """
    return audit_objects(read_input(spark, source, "archive_objects"))
