"""Helpers for flattening nested scan documents from uploads and archives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_entries(
    documents_df: DataFrame, array_col: str, parent_cols: Sequence[str]
) -> DataFrame:
    """Explode `array_col` into one row per entry, with `parent_cols` and a 1-based `position`."""
    exploded_df = documents_df.select(
        *parent_cols, F.posexplode(array_col).alias("index", "entry")
    )
    return exploded_df.select(
        *parent_cols, (F.col("index") + 1).alias("position"), "entry.*"
    )


def union_by_kind(key_col: str, **dfs_by_kind: DataFrame) -> DataFrame:
    """Union several record types into a common schema, filling missing columns with null.

    Each keyword sets the `kind` of its rows. Rows that are not array entries get position 0.
    """
    optional_col_types = {
        "device_id": "string",
        "received_at": "timestamp_ntz",
        "address": "string",
        "ssid": "string",
        "rssi": "int",
        "channel": "int",
        "encryption": "string",
    }
    combined_df = None
    for kind, df in dfs_by_kind.items():
        df = df.withColumnsRenamed({"bssid": "address", "mac": "address"})
        value_cols = [
            (
                F.col(name)
                if name in df.columns
                else F.lit(None).cast(data_type).alias(name)
            )
            for name, data_type in optional_col_types.items()
        ]
        position = (
            F.col("position")
            if "position" in df.columns
            else F.lit(0).alias("position")
        )
        df = df.select(key_col, F.lit(kind).alias("kind"), position, *value_cols)
        combined_df = df if combined_df is None else combined_df.union(df)
    return combined_df
