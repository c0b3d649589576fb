"""Move expired scans from the raw tables to the JSON archive."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions.clock import timestamp_ntz_lit, parse_iso, wall_clock
from beaconlake.operators.joins import skew_aware_join
from beaconlake.operators.totals import sum_by_key, union_by_name
from beaconlake.parallel import run_together
from beaconlake.plans.archive import (
    to_archive_documents,
    window_end_key,
    deduplicate_scans,
    nest_readings,
)
from beaconlake.plans.refresh import ARCHIVE_FOLDER
from beaconlake.settings import resolve_time_setting
from beaconlake.sources.filesystem import Folder
from beaconlake.sources.inputs import BRONZE_TABLES, Bronze, read_bronze
from beaconlake.sources.json_archive import JsonArchive, keys_of
from beaconlake.sources.scratch import materialize, resolve_output_folder, scratch_scope
from beaconlake.sources.swaps import Swaps

log = logging.getLogger(__name__)


def archive_expired(
    bronze: Bronze, archive: JsonArchive, cutoff: datetime
) -> tuple[list[str], DataFrame]:
    """Archive scans before `cutoff`; return their archive keys and the checksum-verified scan ids.

    Entries archived and purged by an earlier run are preserved in their document.
    """
    scans = deduplicate_scans(
        bronze.scans.filter(wall_clock("received_at") < timestamp_ntz_lit(cutoff))
    )
    scans = materialize(scans.withColumn("archive_key", window_end_key()))
    scan_id = F.col("scan_id").try_cast(scans.schema["scan_id"].dataType)
    existing_documents = archive.read(keys_of(scans))
    readings = (
        union_by_name(
            getattr(bronze, name), existing_documents.select(scan_id, F.inline(name))
        )
        for name in ("networks", "stations")
    )
    documents = materialize(
        to_archive_documents(nest_readings(scans, *readings), F.col("archive_key"))
    )
    keys = archive.upsert(documents).keys

    def compute_checksums(df: DataFrame) -> DataFrame:
        content = F.to_json(F.struct(*documents.columns), {"ignoreNullFields": "false"})
        return df.select(scan_id, F.sha2(content, 256).alias("digest"))

    stored = compute_checksums(archive.read(keys))
    verified = compute_checksums(documents).join(stored, stored.columns, "left_semi")
    return keys, materialize(verified.select("scan_id"))


def write_retained_bronze(
    bronze: Bronze, scan_ids: DataFrame, destination: Folder
) -> None:
    """Write the raw tables to a new source folder, excluding the given scans and their readings."""
    swaps = Swaps(destination)
    swaps.recover()

    def write_table(table: str, df: DataFrame) -> None:
        join_key = "id" if table == "bronze_scans" else "scan_id"
        with destination.staging() as staging:
            retained = skew_aware_join(
                df, scan_ids.toDF(join_key), [join_key], "left_anti"
            )
            retained.write.parquet(destination.path(f"{staging}/{table}"))
            swaps.put(f"{staging}/{table}", f"{table}.parquet")

    run_together(
        *(
            partial(write_table, *name_and_df)
            for name_and_df in zip(BRONZE_TABLES, bronze)
        )
    )


def bronze_retention(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    retention_cutoff: datetime | None = None,
    archive: str = "",
) -> DataFrame:
    """Archive scans before the cutoff and write the raw tables without the verified scans.

    A scan and its readings are purged only after its document is read back and verified. The source
    is not modified: use the destination as the source for later runs. `archive` defaults to
    `scan_archive` in the destination. Returns counts of distinct purged rows, distinct retained
    rows and archived documents per table and day.
    """
    cutoff = resolve_time_setting("retention_cutoff", retention_cutoff)
    folder = Folder(spark, resolve_output_folder(spark, destination))
    if folder.is_same(source):
        raise ValueError("the destination must not be the source")
    source_bronze = read_bronze(spark, source)
    json_archive = JsonArchive(spark, archive or folder.path(ARCHIVE_FOLDER))
    with scratch_scope(spark):
        keys, verified_ids = archive_expired(source_bronze, json_archive, cutoff)
        write_retained_bronze(source_bronze, verified_ids, folder)
        log.info("purged %d scans", verified_ids.count())

    documents = json_archive.read(keys).withColumn(
        "received_at", parse_iso("received_at")
    )
    counts = sum_by_key(
        ["table_name", "day"],
        *_distinct_row_counters(source_bronze, "rows_before"),
        *_distinct_row_counters(read_bronze(spark, folder.root), "kept_rows"),
        documents.select(*_row_count_columns("bronze_scans", "archived_documents")),
    )
    purged_count = (F.col("rows_before") - F.col("kept_rows")).alias("purged_rows")
    return counts.select(
        "table_name", "day", purged_count, "kept_rows", "archived_documents"
    )


def _distinct_row_counters(bronze: Bronze, count_column: str) -> list[DataFrame]:
    return [
        df.select("id", "received_at")
        .distinct()
        .select(*_row_count_columns(table, count_column))
        for table, df in zip(BRONZE_TABLES, bronze)
    ]


def _row_count_columns(table: str, count_column: str) -> list[Column]:
    day = F.to_date(wall_clock("received_at")).alias("day")
    return [F.lit(table).alias("table_name"), day, F.lit(1).alias(count_column)]
