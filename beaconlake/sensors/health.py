"""Sensor health metrics: scan regularity and RSSI validity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null, radio
from beaconlake.functions.clock import MINUTE, time_bucket_index
from beaconlake.lake import located_scans
from beaconlake.operators.joins import repartition_bounded
from beaconlake.operators.sequences import summarize_gaps
from beaconlake.sources.inputs import read_bronze


def sensor_health_daily(spark: SparkSession, source: str) -> DataFrame:
    """Report scans, scans without networks, invalid RSSIs and the longest gap per sensor and day.

    Readings are attributed to the day of their scan, regardless of their own timestamp. Gaps that
    span midnight are excluded.
    """
    bronze = read_bronze(spark, source)
    networks, stations = (
        repartition_bounded(readings.filter(all_not_null("scan_id")), ["scan_id", "id"])
        .select("scan_id", "id", radio.valid_rssi().alias("is_valid"))
        .distinct()
        .withColumn("is_network", F.lit(readings is bronze.networks))
        for readings in (bronze.networks, bronze.stations)
    )
    scan_stats = (
        networks.union(stations)
        .groupBy("scan_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(~F.col("is_valid")).alias("corrupt"),
            F.bool_or("is_network").alias("has_networks"),
        )
    )
    scans = located_scans(bronze.scans).withColumn("day", F.to_date("received_at"))
    sensor_day_key = ["device_id", "day"]
    counts = (
        scans.join(scan_stats, "scan_id", "left")
        .groupBy(sensor_day_key)
        .agg(
            F.count("*").alias("scan_count"),
            (F.count("*") - F.count_if("has_networks")).alias("empty_scan_count"),
            F.zeroifnull(F.sum("readings")).alias("reading_count"),
            F.zeroifnull(F.sum("corrupt")).alias("bad_rssi_count"),
            (F.sum("corrupt") / F.sum("readings")).alias("bad_rssi_share"),
        )
    )
    gaps = summarize_gaps(
        scans, sensor_day_key, "received_at", time_bucket_index("received_at", MINUTE)
    )
    # Multiple scans that all share a timestamp have no gap between distinct times, so report 0.
    longest_gap = F.when(
        F.col("scan_count") > 1, F.zeroifnull(F.col("longest_gap").cast("bigint"))
    )
    joined = counts.join(gaps, sensor_day_key)
    return joined.select(*counts.columns, longest_gap.alias("longest_gap_seconds"))
