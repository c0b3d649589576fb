"""Distributions of readings by RSSI and by SSID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null
from beaconlake.lake import Lake
from beaconlake.operators.quantiles import histogram, rank_at_percentile, value_at_rank

SIGNAL_PERCENTILES = (5, 50, 95)
MIN_FREQUENT_SHARE = 0.0015
# Tracking this many SSIDs bounds the sketch error at 0.022% of readings, so every SSID with a
# 0.2% share reaches `MIN_FREQUENT_SHARE` and none below 0.1% does.
MAX_TRACKED_SSIDS = 10_000
MERGE_GROUPS = 256


def approx_rssi_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute p5, p50 and p95 RSSI per sensor and channel, for coverage planning.

    RSSI has only 121 possible values, so a histogram is both exact and smaller than a sketch.
    """
    group_cols = ["device_id", "channel"]
    percentiles = (
        value_at_rank("rssi", rank_at_percentile(percent)).alias(f"rssi_p{percent:02d}")
        for percent in SIGNAL_PERCENTILES
    )
    counts = histogram(Lake(spark, source).sensor_networks, group_cols, "rssi")
    return counts.groupBy(group_cols).agg(
        F.sum("frequency").alias("reading_count"), *percentiles
    )


def approx_frequent_ssids(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the most frequent SSIDs (heavy hitters), such as hotspot chains.

    SSIDs are never shuffled: each task builds one frequent-items sketch, and the sketches are
    merged in two stages so that no task receives all of them.
    """
    max_items = F.lit(MAX_TRACKED_SSIDS)
    sketches = (
        Lake(spark, source)
        .networks.filter(all_not_null("ssid"))
        .groupBy(F.pmod(F.spark_partition_id(), MERGE_GROUPS))
        .agg(
            F.call_function("approx_top_k_accumulate", F.col("ssid"), max_items).alias(
                "sketch"
            ),
            F.count("*").alias("readings"),
        )
    )
    # Without a grouping key, an empty partition yields an untyped sketch that Spark fails on.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_items).alias(
            "sketch"
        ),
        F.sum("readings").alias("total_readings"),
    )
    top_ssids = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), max_items)
    )
    counts = merged.select(
        top_ssids.alias("ssid", "reading_estimate"), "total_readings"
    )
    return counts.filter(
        F.col("reading_estimate") >= MIN_FREQUENT_SHARE * F.col("total_readings")
    )
