"""Detect beacon spoofing: beacon floods, cloned BSSIDs and sudden RSSI shifts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null, radio
from beaconlake.lake import Lake
from beaconlake.operators.joins import skew_aware_join
from beaconlake.operators.quantiles import histogram, median
from beaconlake.operators.sessions import time_span_aggs
from beaconlake.plans.archive import deduplicate_scans
from beaconlake.plans.gold import with_window
from beaconlake.plans.silver import NETWORKS
from beaconlake.sources.inputs import read_input
from beaconlake.sources.scratch import materialize

FLOOD_FACTOR = 3
# Signals leak into adjacent channels, so only a distance of two or more indicates a second radio.
CLONE_CHANNEL_DISTANCE = 2
SHIFT_DB = 10
BASELINE_WINDOWS = 6
MIN_SHIFT_READINGS = 3


def beacon_flood_scans(
    spark: SparkSession, source: str, factor: int = FLOOD_FACTOR
) -> DataFrame:
    """Find scans whose BSSID count exceeds `factor` times the median for their sensor.

    `single_use_count` distinguishes a flood from a busy area: fake BSSIDs appear in only one scan.
    """
    lake = Lake(spark, source)
    scans = deduplicate_scans(lake.scans.filter(all_not_null("device_id")))
    sightings = skew_aware_join(lake.heard(NETWORKS), scans, ["scan_id"])
    scan_sizes = materialize(
        sightings.groupBy(scans.columns).agg(
            F.count_distinct("bssid").alias("bssid_count")
        )
    )
    # n readings yield at most sqrt(2n) distinct scan sizes, so the histogram is small.
    medians = (
        histogram(scan_sizes, ["device_id"], "bssid_count")
        .groupBy("device_id")
        .agg(median("bssid_count").alias("median_count"))
    )
    flood_scans = skew_aware_join(scan_sizes, medians, ["device_id"]).filter(
        F.col("bssid_count") > factor * F.col("median_count")
    )
    single_use_counts = (
        sightings.groupBy("device_id", "bssid")
        .agg(F.min("scan_id").alias("scan_id"), F.max("scan_id").alias("last_scan_id"))
        .filter(F.col("scan_id") == F.col("last_scan_id"))
        .groupBy("scan_id")
        .agg(F.count("*").alias("single_use_count"))
    )
    return flood_scans.join(single_use_counts, "scan_id", "left").fillna(
        0, "single_use_count"
    )


def cloned_bssids(spark: SparkSession, source: str) -> DataFrame:
    """Find BSSIDs seen on non-adjacent channels in one scan, which implies more than one radio.

    Reads from bronze because silver keeps only the stronger of the two readings.
    """
    sightings = NETWORKS.sightings(read_input(spark, source, "bronze_networks"))
    scan_stats = (
        sightings.filter(
            radio.is_non_empty("bssid")
            & all_not_null("scan_id")
            & radio.valid_channel()
        )
        .groupBy("bssid", "scan_id")
        .agg(
            (F.max("channel") - F.min("channel") >= CLONE_CHANNEL_DISTANCE).alias(
                "is_conflict"
            ),
            F.bit_or(radio.channel_bit()).alias("channels"),
            *time_span_aggs(),
        )
    )
    is_conflict = F.col("is_conflict")
    return (
        scan_stats.groupBy("bssid")
        .agg(
            F.count_if(is_conflict).alias("conflict_scan_count"),
            F.count("*").alias("scan_count"),
            F.bit_or(F.when(is_conflict, F.col("channels"))).alias("channels"),
            F.min(F.when(is_conflict, F.col("first_seen"))).alias("first_seen"),
            F.max(F.when(is_conflict, F.col("last_seen"))).alias("last_seen"),
        )
        .filter(F.col("conflict_scan_count") > 0)
        .withColumn("channels", radio.decode_channel_mask("channels"))
    )


def rssi_shift_alerts(
    spark: SparkSession, source: str, shift_db: int = SHIFT_DB
) -> DataFrame:
    """Find half-hour windows where a BSSID's mean RSSI at a sensor deviates from its baseline.

    The baseline is the mean over the six preceding windows in which that sensor observed the BSSID.
    """
    readings = Lake(spark, source).sensor_networks.filter(
        radio.has_address_and_timestamp("bssid")
    )
    keys = ["device_id", "bssid"]
    lookback = (
        Window.partitionBy(*keys)
        .orderBy("window_start")
        .rowsBetween(-BASELINE_WINDOWS, -1)
    )
    window_stats = (
        with_window(readings)
        .groupBy(*keys, "window_start")
        .agg(F.count("*").alias("reading_count"), F.sum("rssi").alias("rssi_sum"))
        .withColumn("baseline_count", F.sum("reading_count").over(lookback))
        .withColumn("baseline_sum", F.sum("rssi_sum").over(lookback))
    )
    # Cross-multiply to compare the means: floating-point error could hide a shift of exactly 10 dB.
    count, baseline_count = (
        F.col(name).cast("decimal(18)") for name in ("reading_count", "baseline_count")
    )
    scaled_shift = F.abs(
        F.col("rssi_sum") * baseline_count - F.col("baseline_sum") * count
    )
    return (
        window_stats.filter(
            (count >= MIN_SHIFT_READINGS) & (baseline_count >= MIN_SHIFT_READINGS)
        )
        .filter(scaled_shift >= shift_db * count * baseline_count)
        .select(
            *keys,
            "window_start",
            "reading_count",
            (F.col("rssi_sum") / F.col("reading_count")).alias("avg_rssi"),
            "baseline_count",
            (F.col("baseline_sum") / F.col("baseline_count")).alias("baseline_rssi"),
        )
    )
