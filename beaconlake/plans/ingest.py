"""Idempotent ingestion of raw sensor uploads into bronze tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake import schemas
from beaconlake.functions import all_not_null
from beaconlake.functions.json_text import is_json_object, parse_json_as
from beaconlake.operators.joins import skew_aware_join
from beaconlake.parallel import run_together
from beaconlake.plans.documents import union_by_kind, explode_entries
from beaconlake.sources.append_only import AppendOnlyTable
from beaconlake.sources.inputs import (
    BRONZE_TABLES,
    SIGN_BIT,
    UPLOADED,
    Bronze,
    get_loaded_table,
    read_input,
)
from beaconlake.sources.layouts import TableLayout, by_id_block
from beaconlake.sources.scratch import materialize, resolve_output_folder
from beaconlake.sources.tables import Table
from beaconlake.sources.upkeep import insert_missing

PAYLOAD_QUARANTINE = TableLayout(
    "payload_quarantine",
    schemas.SCAN_PAYLOADS,
    [by_id_block("payload_id")],
    ["payload_id"],
)
LOAD_LOG = TableLayout(
    "payload_load_log",
    "payload_id bigint, received_at timestamp_ntz, status string, device_id string, "
    "network_count bigint, station_count bigint",
    [by_id_block("payload_id")],
    ["payload_id"],
)


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse `body` into `upload` (null if rejected), keeping `body` only for rejected payloads."""
    upload = F.when(is_json_object("body"), parse_json_as("body", schemas.PAYLOAD_BODY))
    parsed = payloads.withColumn("upload", upload)
    return parsed.withColumn("body", F.when(F.isnull("upload"), F.col("body")))


class PayloadLoader:
    """Loads payloads into three bronze tables, a quarantine table and a load log in one folder."""

    def __init__(self, spark: SparkSession, destination: str):
        self.scans, self.networks, self.stations = (
            get_loaded_table(spark, destination, table, UPLOADED)
            for table in BRONZE_TABLES
        )
        self.quarantine = Table(spark, destination, PAYLOAD_QUARANTINE)
        self.log = Table(spark, destination, LOAD_LOG)

    def apply(self, payloads: DataFrame) -> Bronze:
        """Load the payloads and return their bronze rows, including any already stored.

        Existing rows are skipped in each table, so an interrupted load is safe to retry.
        The load log is written last.
        """
        parsed = materialize(parse_payloads(payloads.distinct()))
        uploads = parsed.filter(all_not_null("upload")).select(
            F.col("payload_id").alias("scan_id"), "received_at", "upload.*"
        )
        bronze = Bronze(
            uploads.withColumnRenamed("scan_id", "id").select(self.scans.columns),
            _extract_readings(uploads, "networks").select(self.networks.columns),
            _extract_readings(uploads, "stations").select(self.stations.columns),
        )
        run_together(
            lambda: insert_missing(self.scans, bronze.scans),
            lambda: insert_missing(self.networks, bronze.networks),
            lambda: insert_missing(self.stations, bronze.stations),
            lambda: insert_missing(self.quarantine, parsed.filter(F.isnull("upload"))),
        )
        insert_missing(self.log, _build_log_entries(parsed))
        return bronze

    def read(self) -> DataFrame:
        """Return the load log."""
        return self.log.read()

    def listing(self) -> DataFrame:
        """Return all stored scans, readings and rejected payloads, keyed by `payload_id`."""
        scans = self.scans.read().withColumnRenamed("id", "payload_id")

        def read_entries(table: AppendOnlyTable) -> DataFrame:
            readings = table.read().withColumnRenamed("scan_id", "payload_id")
            position = (F.col("id") - _base_reading_id("payload_id")).cast("int")
            with_position = readings.withColumn("position", position)
            return skew_aware_join(
                with_position, scans.drop("received_at"), ["payload_id"]
            )

        return union_by_kind(
            "payload_id",
            scan=scans,
            network=read_entries(self.networks),
            station=read_entries(self.stations),
            rejected=self.quarantine.read(),
        )


def _extract_readings(uploads: DataFrame, array_column: str) -> DataFrame:
    entries = explode_entries(uploads, array_column, ["scan_id", "received_at"])
    return entries.withColumn("id", _base_reading_id("scan_id") + F.col("position"))


def _base_reading_id(payload_id_column: str) -> Column:
    """Return the base id for an upload's readings, far below any exported id.

    Readings are numbered from this base in array order. Their unique key is (`scan_id`, `id`), i.e.
    the full payload id and the position. The hash only separates the ids of different uploads.
    """
    return F.shiftrightunsigned(F.xxhash64(payload_id_column), 2) + F.lit(SIGN_BIT)


def _build_log_entries(parsed: DataFrame) -> DataFrame:
    def count_entries(column: str) -> Column:
        return F.when(all_not_null("upload"), F.zeroifnull(F.array_size(column))).cast(
            "bigint"
        )

    return parsed.select(
        "payload_id",
        "received_at",
        F.when(all_not_null("upload"), "loaded").otherwise("rejected").alias("status"),
        "upload.device_id",
        count_entries("upload.networks").alias("network_count"),
        count_entries("upload.stations").alias("station_count"),
    )


def payload_ingest(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Split uploads into scan, access-point and client rows; quarantine malformed payloads.

    Each upload becomes a separate scan, even if an exported scan has the same id. A signal or
    channel of the wrong type loads as null; a payload is rejected only if its body is not a single
    complete JSON object. The load is idempotent.
    """
    loader = PayloadLoader(spark, resolve_output_folder(spark, destination))
    loader.apply(read_input(spark, source, "scan_payloads"))
    return loader.listing()
