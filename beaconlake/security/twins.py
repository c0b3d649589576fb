"""Detect evil twins: multiple access points advertising one SSID in the same half-hour window."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null, radio
from beaconlake.functions.clock import HALF_HOUR, seconds_interval, time_bucket_index
from beaconlake.lake import Lake
from beaconlake.operators.joins import skew_aware_join, with_group_aggregates
from beaconlake.plans.gold import SSID_WINDOW_KEY, has_twins, with_window
from beaconlake.sources.scratch import materialize


def aggregate_announcements(networks: DataFrame) -> DataFrame:
    """Compute `reading_count`, `max_rssi` and `was_open` per visible SSID, window and BSSID."""
    return (
        with_window(networks.filter(all_not_null("ssid", "received_at")))
        .groupBy(*SSID_WINDOW_KEY, "bssid")
        .agg(
            F.count("*").alias("reading_count"),
            F.max("rssi").alias("max_rssi"),
            F.bool_or("is_open_network").alias("was_open"),
        )
    )


def find_suspicious_windows(announcements: DataFrame) -> DataFrame:
    """Return each SSID and window that has twins in `announcements`, with its `bssid_count`."""
    counts = announcements.groupBy(SSID_WINDOW_KEY).agg(
        F.count("*").alias("bssid_count")
    )
    return counts.filter(has_twins("bssid_count"))


def evil_twin_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Return one alert per SSID and half-hour window with twins, including metrics for ranking.

    An attack typically appears as an open access point among secured ones, or as a new access point
    with the strongest signal.
    """
    strongest_bssid = F.min_by("bssid", F.struct(-F.col("max_rssi"), "bssid"))
    return (
        aggregate_announcements(Lake(spark, source).networks)
        .groupBy(SSID_WINDOW_KEY)
        .agg(
            F.count("*").alias("bssid_count"),
            F.count_if("was_open").alias("open_bssid_count"),
            F.sum("reading_count").alias("reading_count"),
            F.max("max_rssi").alias("max_rssi"),
            strongest_bssid.alias("strongest_bssid"),
        )
        .filter(has_twins("bssid_count"))
    )


def evil_twin_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Merge each SSID's consecutive suspicious windows into episodes with a start, end and size.

    `peak_bssid_count` is the maximum BSSID count in any half-hour window, and `bssid_count` is the
    distinct count over the whole episode.
    """
    readings = Lake(spark, source).networks
    announcements = materialize(
        aggregate_announcements(readings).select(*SSID_WINDOW_KEY, "bssid")
    )
    # Gaps and islands: the bucket index minus the row number is constant over consecutive windows.
    ssid_spec = Window.partitionBy("ssid").orderBy("window_start")
    run_id = time_bucket_index("window_start", HALF_HOUR) - F.row_number().over(
        ssid_spec
    )
    episode_spec = Window.partitionBy("ssid", "run")
    episode_windows = (
        find_suspicious_windows(announcements)
        .withColumn("run", run_id)
        .select(
            *SSID_WINDOW_KEY,
            F.min("window_start").over(episode_spec).alias("episode_start"),
            (
                F.max("window_start").over(episode_spec) + seconds_interval(HALF_HOUR)
            ).alias("episode_end"),
            F.count("*").over(episode_spec).alias("window_count"),
            F.max("bssid_count").over(episode_spec).alias("peak_bssid_count"),
        )
    )
    return (
        skew_aware_join(announcements, episode_windows, SSID_WINDOW_KEY)
        .groupBy(
            "ssid", "episode_start", "episode_end", "window_count", "peak_bssid_count"
        )
        .agg(F.count_distinct("bssid").alias("bssid_count"))
    )


def sensor_network_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute half-hourly network metrics and evil twin flags per sensor.

    Grouping by sensor avoids false positives when distant sites use the same SSID. Unlike in gold,
    `scan_count` counts distinct scans, and readings without a sensor or timestamp are excluded.
    """
    readings = Lake(spark, source).sensor_networks.filter(
        radio.has_address_and_timestamp("bssid")
    )
    stats = materialize(
        with_window(readings)
        .groupBy("device_id", "bssid", *SSID_WINDOW_KEY)
        .agg(
            *radio.signal_aggregates(), F.count_distinct("scan_id").alias("scan_count")
        )
    )
    local_count = F.count("*").alias("local_bssid_count")
    metrics = with_group_aggregates(stats, ["device_id", *SSID_WINDOW_KEY], local_count)
    return metrics.withColumn("is_suspicious", has_twins("local_bssid_count"))
