"""Batch and streaming readers for the raw input tables in a source folder.

Each table is stored at `<source>/<table>.parquet`, as a single file or a folder of files. Bronze
tables also include any dumps and uploads loaded into the same source folder.
"""

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake import schemas
from beaconlake.functions.clock import ntz_to_utc_timestamp, cast_timestamps_to_ntz
from beaconlake.settings import require_settings
from beaconlake.sources.append_only import AppendOnlyTable
from beaconlake.sources.filesystem import Folder
from beaconlake.sources.layouts import TableLayout, by_day

BRONZE_TABLES = ("bronze_scans", "bronze_networks", "bronze_stations")
DUMPED, UPLOADED = "dumped", "uploaded"
SIGN_BIT = -(2**63)


class Bronze(NamedTuple):
    """The bronze layer: uploaded scans and the access points and client devices each detected."""

    scans: DataFrame
    networks: DataFrame
    stations: DataFrame


def get_loaded_table(
    spark: SparkSession, folder: str, table: str, origin: str
) -> AppendOnlyTable:
    """Return the append-only table that stores a bronze table's `DUMPED` or `UPLOADED` rows.

    Rows with the same id have the same timestamp. Including the timestamp in the key lets a load
    scan only the date partitions it touches.
    """
    key = (
        ["id", "received_at"]
        if table == "bronze_scans"
        else ["id", "scan_id", "received_at"]
    )
    partitions = [by_day("received_at", "received_date")]
    layout = TableLayout(f"{origin}_{table}", schemas.INPUTS[table], partitions, key)
    return AppendOnlyTable(spark, folder, layout)


def input_path(source: str, table: str) -> str:
    require_settings(source=source)
    return f"{source}/{table}.parquet"


def has_input(spark: SparkSession, source: str, table: str) -> bool:
    return Folder(spark, input_path(source, table)).exists() or bool(
        _list_origins(spark, source, table)
    )


def input_schema(spark: SparkSession, source: str, table: str) -> str:
    """Return the declared schema, adapted to a bronze export's string ids or zoned timestamps."""
    path = input_path(source, table)
    declared_schema = schemas.INPUTS[table]
    if table not in BRONZE_TABLES or not Folder(spark, path).exists():
        return declared_schema
    try:
        return schemas.adapt_schema(declared_schema, spark.read.parquet(path).dtypes)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return declared_schema


def read_as_stored(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a table using its `input_schema`."""
    path = input_path(source, table)
    reader = spark.read.schema(input_schema(spark, source, table))
    origins = _list_origins(spark, source, table)
    has_only_loaded_rows = origins and not Folder(spark, path).exists()
    df = reader.parquet() if has_only_loaded_rows else reader.parquet(path)
    for origin in origins:
        loaded_df = get_loaded_table(spark, source, table, origin).read()
        df = df.union(align_with_exported(loaded_df, df, origin))
    return df


def read_input(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a table, converting zoned timestamps to `timestamp_ntz` in UTC."""
    return cast_timestamps_to_ntz(read_as_stored(spark, source, table))


def read_bronze(spark: SparkSession, source: str) -> Bronze:
    return Bronze(*(read_as_stored(spark, source, table) for table in BRONZE_TABLES))


def stream_input(
    spark: SparkSession, source: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the same rows as `read_input`, plus those from files and loads that arrive later."""
    if not has_input(spark, source, table):
        raise FileNotFoundError(input_path(source, table))

    def read_file_stream(pattern: str, schema: str) -> DataFrame:
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(f"{source}/{pattern}")

    # Unlike a plain path, a glob pattern may match a single file, or no files yet.
    df = read_file_stream(f"{{{table}.parquet}}", input_schema(spark, source, table))
    for origin in (DUMPED, UPLOADED) if table in BRONZE_TABLES else ():
        loaded_df = read_file_stream(f"{origin}_{table}/*=*", schemas.INPUTS[table])
        df = df.union(align_with_exported(loaded_df, df, origin))
    return cast_timestamps_to_ntz(df)


def align_with_exported(
    loaded_df: DataFrame, exported_df: DataFrame, origin: str
) -> DataFrame:
    """Cast loaded rows to the exported schema so the two can be unioned.

    Uploads use a separate id sequence. To avoid collisions, the sign bit of their scan ids is
    flipped, which is lossless and offsets them by 2^63 from the exported scan with the same id.
    """
    if origin == UPLOADED:
        id_column = "scan_id" if "scan_id" in loaded_df.columns else "id"
        loaded_df = loaded_df.withColumn(
            id_column, F.col(id_column).bitwiseXOR(F.lit(SIGN_BIT))
        )
    return loaded_df.select(
        *(
            (
                ntz_to_utc_timestamp(name)
                if dtype == "timestamp"
                else F.col(name).cast(dtype)
            ).alias(name)
            for name, dtype in exported_df.dtypes
        )
    )


def _list_origins(spark: SparkSession, source: str, table: str) -> list[str]:
    folder = Folder(spark, source)
    return [
        origin for origin in (DUMPED, UPLOADED) if folder.exists(f"{origin}_{table}")
    ]
