"""Signal strength and availability per sensor and access point."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null, radio
from beaconlake.lake import Lake, located_scans
from beaconlake.operators.joins import skew_aware_join
from beaconlake.operators.ranking import top_n_per_key, top_two_per_key
from beaconlake.operators.sequences import summarize_gaps, with_row_number_by_time
from beaconlake.plans.silver import NETWORKS
from beaconlake.sources.scratch import materialize

TOP_ACCESS_POINTS = 5
POSITION_SLICE_BITS = 20


def ap_availability(spark: SparkSession, source: str) -> DataFrame:
    """Compute the detection rate and longest run of missed scans per sensor and access point.

    Only scans from the first detection to the last are counted. Gaps are measured in scans rather
    than time, so sensor downtime does not count as a dropout.
    """
    lake = Lake(spark, source, published=False)
    valid_scans = located_scans(lake.scans)
    numbered_scans = with_row_number_by_time(
        valid_scans, ["device_id"], "received_at", "scan_id"
    )
    detections = skew_aware_join(lake.heard(NETWORKS), numbered_scans, ["scan_id"])
    position_bucket = F.shiftright("position", POSITION_SLICE_BITS)
    span = F.col("last") - F.col("first") + 1
    return summarize_gaps(
        detections, ["device_id", "bssid"], "position", position_bucket
    ).select(
        "device_id",
        "bssid",
        F.col("count").alias("heard_scans"),
        span.alias("span_scans"),
        (F.col("count") / span).alias("availability"),
        F.zeroifnull(F.col("longest_gap") - 1).alias("longest_miss"),
    )


def ap_nearest_sensor(spark: SparkSession, source: str) -> DataFrame:
    """Locate each access point by the two sensors with the highest mean RSSI."""
    signals = materialize(Lake(spark, source).signal_levels)
    nearest = top_two_per_key(
        signals, ["bssid"], [F.desc("rssi"), "device_id"], ["device_id", "rssi"]
    )
    sensor_counts = signals.groupBy("bssid").agg(F.count("*").alias("sensor_count"))
    return sensor_counts.join(nearest, "bssid").select(
        *sensor_counts.columns,
        F.col("best.device_id").alias("nearest_device"),
        F.col("best.rssi").alias("nearest_rssi"),
        F.col("second.device_id").alias("second_device"),
        F.col("second.rssi").alias("second_rssi"),
    )


def strongest_aps_per_sensor(
    spark: SparkSession, source: str, count: int = TOP_ACCESS_POINTS
) -> DataFrame:
    """Return the top access points by mean RSSI per sensor and day, with their latest SSID."""
    readings = Lake(spark, source).sensor_networks.filter(
        radio.has_address_and_timestamp("bssid")
    )
    recency_key = F.when(all_not_null("ssid"), F.struct("received_at", "id"))
    daily = readings.groupBy(
        "device_id", F.to_date("received_at").alias("day"), "bssid"
    ).agg(
        F.max_by("ssid", recency_key).alias("ssid"),
        F.avg("rssi").alias("avg_rssi"),
        F.count("*").alias("reading_count"),
    )
    order_by = [F.desc("avg_rssi"), F.desc("reading_count"), "bssid"]
    return top_n_per_key(daily, ["device_id", "day"], order_by, count).select(
        "device_id", "day", "position", "bssid", "ssid", "avg_rssi", "reading_count"
    )
