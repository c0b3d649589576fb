"""Helpers for building small raw tables. All names and addresses in the tests are synthetic."""

from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from beaconlake import schemas

AP = "AA:BB:CC:00:00:01"
CLIENT = "D0:AD:00:00:00:01"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(time_of_day: str, day: int = 10) -> datetime:
    """Return a timestamp for the given time and day in March 2025."""
    return datetime.fromisoformat(f"2025-03-{day:02d}T{time_of_day}")


NOON = at("12:00")


def scan(id, device_id="hall", received_at=NOON) -> tuple:
    return id, device_id, received_at


def network(
    id,
    scan_id=1,
    ssid="cafe",
    bssid=AP,
    rssi=-50,
    channel=6,
    encryption="WPA2",
    received_at=NOON,
) -> tuple:
    return id, scan_id, ssid, bssid, rssi, channel, encryption, received_at


def make_station_row(
    id, scan_id=1, mac=CLIENT, rssi=-50, channel=6, received_at=NOON
) -> tuple:
    return id, scan_id, mac, rssi, channel, received_at


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    fields = dict(field.split() for field in schema.split(","))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}
    )
    return pa.Table.from_pylist([dict(zip(fields, row)) for row in rows], arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_source(source_dir: Path, **tables: list[tuple]) -> str:
    """Append a Parquet file to each given raw table and create any other missing tables as empty."""
    for table, schema in schemas.INPUTS.items():
        table_dir = Path(source_dir, f"{table}.parquet")
        if table in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            # Write to a hidden file, then rename, so streaming readers never see a partial file.
            pq.write_table(
                make_arrow_table(schema, tables.get(table, [])), table_dir / "_incoming"
            )
            (table_dir / "_incoming").rename(table_dir / f"{uuid4()}.parquet")
    return str(source_dir)


def read_rows(source: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{source}/{table}.parquet").to_pylist()
    ]
