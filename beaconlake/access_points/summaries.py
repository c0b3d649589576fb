"""Dashboard aggregates: metric rollups and encryption usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null, radio
from beaconlake.functions.clock import DAY, HOUR, floor_time
from beaconlake.lake import Lake
from beaconlake.operators.joins import skew_aware_join, with_group_aggregates
from beaconlake.plans.gold import SSID_WINDOW_KEY, has_twins, with_window
from beaconlake.sources.scratch import materialize

UNKNOWN_ENCRYPTION = "UNKNOWN"
MIX_LEVELS = ("day_encryption", "day", "encryption", "all")


def network_metrics_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up each access point's metrics to hourly, daily and all-time grains.

    Sums and counts are rolled up rather than means, so every reading has equal weight.
    """
    ap_ssid_metrics = materialize(
        with_window(Lake(spark, source).networks.filter(all_not_null("received_at")))
        .groupBy("bssid", *SSID_WINDOW_KEY)
        .agg(
            F.count("*").alias("scan_count"),
            F.sum("rssi").alias("rssi_sum"),
            F.min("rssi").alias("min_rssi"),
            F.max("rssi").alias("max_rssi"),
        )
    )
    scan_count = F.sum("scan_count").alias("scan_count")
    min_max_aggs = F.min("min_rssi").alias("min_rssi"), F.max("max_rssi").alias(
        "max_rssi"
    )
    window_metrics = (
        with_group_aggregates(
            ap_ssid_metrics, SSID_WINDOW_KEY, F.count("*").alias("bssid_count")
        )
        .groupBy("bssid", "window_start")
        .agg(
            scan_count,
            F.sum("rssi_sum").alias("rssi_sum"),
            *min_max_aggs,
            F.bool_or(has_twins("bssid_count")).alias("is_suspicious"),
        )
    )
    period_starts = {
        "hour": floor_time("window_start", HOUR),
        "day": floor_time("window_start", DAY),
        "all": F.lit(None).cast("timestamp_ntz"),
    }
    return (
        window_metrics.withColumns(period_starts)
        .unpivot(window_metrics.columns, list(period_starts), "grain", "period_start")
        .groupBy("bssid", "grain", "period_start")
        .agg(
            scan_count,
            (F.sum("rssi_sum") / F.sum("scan_count")).alias("avg_rssi"),
            *min_max_aggs,
            F.count("*").alias("window_count"),
            F.count_if("is_suspicious").alias("suspicious_window_count"),
        )
    )


def encryption_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count access points by encryption type, per day and overall, with subtotals.

    An access point that changed encryption is counted under each type, but once in the totals.
    """
    readings = Lake(spark, source).networks.filter(
        radio.has_address_and_timestamp("bssid")
    )
    encryption = F.when(
        radio.is_non_empty("encryption"), F.col("encryption")
    ).otherwise(UNKNOWN_ENCRYPTION)
    level = F.get(F.lit(list(MIX_LEVELS)), F.grouping_id().cast("int"))
    counts = materialize(
        readings.groupBy(
            F.to_date("received_at").alias("day"),
            encryption.alias("encryption"),
            "bssid",
        )
        .count()
        .cube("day", "encryption")
        .agg(
            level.alias("level"),
            F.count_distinct("bssid").alias("ap_count"),
            F.sum("count").alias("reading_count"),
        )
    )
    totals = counts.filter(F.isnull("encryption")).select(
        "day", F.col("ap_count").alias("total")
    )
    return skew_aware_join(counts, totals, ["day"], match_nulls=True).select(
        "level",
        "day",
        "encryption",
        "ap_count",
        "reading_count",
        (F.col("ap_count") / F.col("total")).alias("ap_share"),
    )


def open_network_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Report the count and share of open access points, plus the strongest, per sensor and day."""
    readings = Lake(spark, source).sensor_networks.filter(
        radio.has_address_and_timestamp("bssid")
    )
    open_reading = F.when(
        F.col("is_open_network"),
        F.struct(radio.weakness(), "id", "bssid", "ssid", "rssi"),
    )
    daily = (
        readings.groupBy("device_id", F.to_date("received_at").alias("day"), "bssid")
        .agg(F.min(open_reading).alias("loudest"))
        .groupBy("device_id", "day")
        .agg(
            F.count("*").alias("ap_count"),
            F.count("loudest").alias("open_ap_count"),
            (F.count("loudest") / F.count("*")).alias("open_share"),
            F.min("loudest").alias("loudest"),
        )
    )
    rename_map = {name: f"strongest_open_{name}" for name in ("bssid", "ssid", "rssi")}
    flattened = daily.select("*", *(f"loudest.{name}" for name in rename_map)).drop(
        "loudest"
    )
    return flattened.withColumnsRenamed(rename_map)
