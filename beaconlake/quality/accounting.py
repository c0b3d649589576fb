"""Reconcile readings across the bronze, silver and gold layers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null, radio
from beaconlake.functions.clock import timestamp_ntz_lit
from beaconlake.lake import Lake
from beaconlake.operators.joins import skew_aware_join
from beaconlake.operators.totals import sum_by_key
from beaconlake.plans.gold import (
    METRIC_KEY,
    compute_network_metrics,
    compute_window_stats,
)
from beaconlake.plans.silver import NETWORKS, STATIONS, ReadingKind
from beaconlake.settings import resolve_time_setting
from beaconlake.sources.inputs import read_input
from beaconlake.sources.layouts import TableLayout
from beaconlake.sources.scratch import materialize
from beaconlake.sources.tables import publish

SILVER_REJECTS = TableLayout(
    "silver_rejects",
    "source string, id bigint, scan_id bigint, address string, rssi int, reason string, "
    "kept_id bigint",
)


def get_rejected_readings(kind: ReadingKind, bronze: DataFrame) -> DataFrame:
    """Return distinct raw readings excluded from silver, each with the first matching reason."""
    invalid_reason = (
        F.when(~radio.is_non_empty(kind.address), "missing_address")
        .when(~radio.valid_rssi(), "bad_rssi")
        .when(kind.is_broadcast(), "broadcast")
    )
    dedup_key = ["scan_id", kind.address]
    # Most readings have no duplicates, so the right side of the join is small.
    retained_ids = (
        kind.valid(bronze)
        .groupBy(dedup_key)
        .agg(
            radio.strongest("id").alias("kept_id"),
            (F.min("id") < F.max("id")).alias("contested"),
        )
        .filter("contested")
    )
    classified = skew_aware_join(
        bronze, retained_ids, dedup_key, "left", match_nulls=True
    ).select(
        F.lit(kind.name).alias("source"),
        "id",
        "scan_id",
        F.col(kind.address).alias("address"),
        "rssi",
        invalid_reason.when(F.col("id") != F.col("kept_id"), "superseded").alias(
            "reason"
        ),
        F.when(kind.is_valid(), F.col("kept_id")).alias("kept_id"),
    )
    return classified.filter(all_not_null("reason")).distinct()


def diff_metrics(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows added, removed or changed between two builds of the gold table."""

    def to_key_value(gold: DataFrame, value_column: str) -> DataFrame:
        measures = F.struct(*(name for name in gold.columns if name not in METRIC_KEY))
        return gold.select(
            F.struct(*METRIC_KEY).alias("key"), measures.alias(value_column)
        )

    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("old") != F.col("new"), "changed")
    )
    joined = to_key_value(old, "old").join(to_key_value(new, "new"), "key", "full")
    return joined.filter(change_type.isNotNull()).select(
        "key.*",
        change_type.alias("change"),
        F.col("old.scan_count").alias("old_scan_count"),
        F.col("new.scan_count").alias("new_scan_count"),
        F.col("old.is_suspicious").alias("old_is_suspicious"),
        F.col("new.is_suspicious").alias("new_is_suspicious"),
    )


def silver_rejects(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Quarantine raw readings excluded from silver, with the reason and any superseding row id."""
    networks, stations = (
        get_rejected_readings(kind, read_input(spark, source, kind.bronze))
        for kind in (NETWORKS, STATIONS)
    )
    return publish(networks.union(stations), destination, SILVER_REJECTS)


def networks_one_per_bssid(spark: SparkSession, source: str) -> DataFrame:
    """Return the strongest reading per scan and normalized BSSID.

    Silver deduplicates by raw address, so a `spelling_count` above 1 shows where it double-counts.
    """
    readings = Lake(spark, source).networks.filter(
        all_not_null("scan_id") & radio.is_non_empty("bssid")
    )
    reading = F.struct("id", "ssid", "rssi", "channel", "encryption", "received_at")
    return (
        readings.groupBy("scan_id", "bssid")
        .agg(
            radio.strongest(reading).alias("kept"), F.count("*").alias("spelling_count")
        )
        .select("scan_id", "bssid", "kept.*", "spelling_count")
    )


def layer_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile daily access-point row counts across bronze, silver and gold.

    Duplicate, invalid, superseded and silver rows sum to `bronze_rows`, and `gold_scan_count` must
    equal `silver_rows`. Rows without a timestamp are counted under a null day.
    """
    bronze = read_input(spark, source, "bronze_networks")
    day = F.to_date("received_at").alias("day")
    id_counts = bronze.groupBy("id", day, NETWORKS.is_valid().alias("is_valid")).count()
    bronze_counts = id_counts.groupBy("day").agg(
        F.sum("count").alias("bronze_rows"),
        F.sum(F.col("count") - 1).alias("repeated_rows"),
        F.count_if(~F.col("is_valid")).alias("invalid_rows"),
        F.count_if("is_valid").alias("valid_rows"),
    )
    silver = materialize(NETWORKS.clean(bronze).drop("id", "scan_id"))
    silver_counts = silver.groupBy(day).agg(F.count("*").alias("silver_rows"))
    gold_counts = (
        compute_window_stats(silver)
        .groupBy(F.to_date("window_start").alias("day"))
        .agg(
            F.count("*").alias("gold_rows"),
            F.sum("scan_count").alias("gold_scan_count"),
        )
    )
    return sum_by_key(["day"], bronze_counts, silver_counts, gold_counts).select(
        "day",
        "bronze_rows",
        "repeated_rows",
        "invalid_rows",
        (F.col("valid_rows") - F.col("silver_rows")).alias("superseded_rows"),
        "silver_rows",
        "gold_rows",
        "gold_scan_count",
    )


def gold_refresh_changes(
    spark: SparkSession, source: str, history_end: datetime | None = None
) -> DataFrame:
    """Compare gold built from all readings with gold built from readings before `history_end`.

    Late-arriving readings update past windows, which can change alerts that were already reviewed.
    """
    bronze = read_input(spark, source, "bronze_networks")
    history = bronze.filter(
        F.col("received_at")
        < timestamp_ntz_lit(resolve_time_setting("history_end", history_end))
    )
    old, new = (compute_network_metrics(NETWORKS.clean(df)) for df in (history, bronze))
    return diff_metrics(old, new)
