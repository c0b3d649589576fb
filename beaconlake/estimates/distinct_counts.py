"""Approximate distinct counts using HyperLogLog (HLL) sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null, radio
from beaconlake.lake import Lake
from beaconlake.plans.gold import SSID_WINDOW_KEY, with_window
from beaconlake.sources.layouts import TableLayout
from beaconlake.sources.tables import publish

# 2^14 registers take at most 16 KB and have a standard error of 0.8%, a sixth of the 5% tolerance.
SKETCH_BITS = 14
REACH_DAYS = 3

DAILY_STATION_SKETCHES = TableLayout(
    "daily_station_sketches",
    "device_id string, day date, reading_count bigint, sketch binary",
)


def address_sketch(address_col: str) -> Column:
    """Aggregate addresses into an HLL sketch, hashing first because it ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64(address_col), SKETCH_BITS)


def estimate_reach_from_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling three-day distinct clients per sensor and fleet-wide.

    Fleet-wide rows have a null `device_id`.
    """
    fleet_sketches = daily_sketches.groupBy("day").agg(
        F.sum("reading_count").alias("reading_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.unionByName(fleet_sketches, allowMissingColumns=True)
        .withColumn("age", F.explode(F.lit(list(range(REACH_DAYS)))))
        .groupBy("device_id", F.date_add("day", "age").alias("day"))
        .agg(
            F.sum(F.when(is_same_day, F.col("reading_count"))).alias("reading_count"),
            F.sum(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_stations"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "three_day_stations"
            ),
        )
        .filter(all_not_null("reading_count"))
    )


def approx_station_reach(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Publish an HLL sketch of clients per sensor and day, and merge them to estimate reach."""
    readings = Lake(spark, source).sensor_stations.filter(
        radio.has_address_and_timestamp("mac")
    )
    sketches = readings.groupBy("device_id", F.to_date("received_at").alias("day")).agg(
        F.count("*").alias("reading_count"), address_sketch("mac").alias("sketch")
    )
    return estimate_reach_from_sketches(
        publish(sketches, destination, DAILY_STATION_SKETCHES)
    )


def approx_ssid_bssid_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct BSSIDs per SSID and half-hour window, and flag possible evil twins.

    The flag is exact: an SSID has multiple BSSIDs if and only if its min and max BSSID differ.
    """
    return (
        with_window(
            Lake(spark, source).networks.filter(all_not_null("ssid", "received_at"))
        )
        .groupBy(SSID_WINDOW_KEY)
        .agg(
            F.count("*").alias("reading_count"),
            F.hll_sketch_estimate(address_sketch("bssid")).alias("bssid_estimate"),
            (F.min("bssid") != F.max("bssid")).alias("is_suspicious"),
        )
    )
