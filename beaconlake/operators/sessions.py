"""Sessionization of each key's sightings, split on inactivity gaps longer than half an hour.

Sightings in the same half-hour window always share a session, so they are first pre-aggregated per
window in parallel. Only those aggregates, bounded in number by the time range, are sorted per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.functions.clock import HALF_HOUR, seconds_interval, half_hour

SESSION_GAP = HALF_HOUR


def time_span_aggs(
    start_col: str = "received_at", end_col: str = "received_at"
) -> list[Column]:
    """Return the aggregate expressions for `first_seen` and `last_seen`."""
    return [F.min(start_col).alias("first_seen"), F.max(end_col).alias("last_seen")]


def merge_span_aggs() -> list[Column]:
    """Return the aggregate expressions that merge several time spans into one."""
    return time_span_aggs("first_seen", "last_seen")


def merge_span_and_rssi_aggs() -> list[Column]:
    """Return the aggregate expressions that merge time spans and their `max_rssi`."""
    return [*merge_span_aggs(), F.max("max_rssi").alias("max_rssi")]


def with_session_number(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a 1-based `session` number per key to arbitrary (`first_seen`, `last_seen`) spans."""
    key_window = Window.partitionBy(*keys).orderBy("first_seen", "last_seen")
    max_prior_end = F.max("last_seen").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("first_seen") <= max_prior_end + seconds_interval(
        SESSION_GAP
    )
    flagged_df = spans_df.withColumn("_starts", F.when(is_same_session, 0).otherwise(1))
    return flagged_df.withColumn("session", F.sum("_starts").over(key_window)).drop(
        "_starts"
    )


def aggregate_scan_spans(readings_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `first_seen`, `last_seen` and `max_rssi` per key, scan and window.

    Expects readings with non-null timestamps.
    """
    grouped = readings_df.groupBy(*keys, "scan_id", half_hour().alias("window_start"))
    return grouped.agg(*time_span_aggs(), F.max("rssi").alias("max_rssi"))


def with_scan_counts(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `scans` count and the same scan's `earlier_window` to `aggregate_scan_spans` output."""
    scan_window = Window.partitionBy(*keys, "scan_id").orderBy("window_start")
    return spans_df.withColumns(
        {
            "scans": F.isnotnull("scan_id").cast("bigint"),
            "earlier_window": F.lag("window_start").over(scan_window),
        }
    )


def sessionize(scan_counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and `session` with its time span, `scan_count` and `max_rssi`.

    Takes the output of `with_scan_counts`. A scan is not recounted if its previous window is in the
    same session, which gives a distinct count without shuffling scan ids. The `tallies` column lets
    a session be extended incrementally without rereading its sightings.
    """
    span_aggs = merge_span_and_rssi_aggs()
    total_scans = F.sum("scans")
    windows_df = scan_counts_df.groupBy(
        *keys, half_hour("first_seen"), "earlier_window"
    ).agg(*span_aggs, total_scans.alias("scans"))
    session_start = F.min("first_seen").over(Window.partitionBy(*keys, "session"))
    is_new_scan = F.isnull("earlier_window") | (
        F.col("earlier_window") < half_hour(session_start)
    )
    new_scan_cols = {
        "scans": F.when(is_new_scan, F.col("scans")).otherwise(0),
        "earlier_window": F.when(is_new_scan, F.col("earlier_window")),
    }
    return (
        with_session_number(windows_df, keys)
        .withColumns(new_scan_cols)
        .groupBy(*keys, "session", "earlier_window")
        .agg(*span_aggs, total_scans.alias("scans"))
        .groupBy(*keys, "session")
        .agg(
            *span_aggs,
            total_scans.alias("scan_count"),
            F.sort_array(F.collect_list(F.struct("earlier_window", "scans"))).alias(
                "tallies"
            ),
        )
    )
