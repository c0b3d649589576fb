"""Gold layer: signal metrics per half-hour window and evil-twin detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null, radio
from beaconlake.functions.clock import half_hour
from beaconlake.operators.joins import repartition_by_range_bounded, skew_aware_join
from beaconlake.operators.sieve import Sieve
from beaconlake.plans.silver import STATIONS, silver_networks
from beaconlake.sources.inputs import read_input
from beaconlake.sources.layouts import TableLayout, by_day
from beaconlake.sources.scratch import materialize, resolve_output_folder, scratch_scope
from beaconlake.sources.tables import publish

GOLD_NETWORK_METRICS = TableLayout(
    "gold_network_metrics",
    "bssid string, ssid string, encryption string, is_open_network boolean, channel int, "
    "window_start timestamp_ntz, avg_rssi double, min_rssi int, max_rssi int, scan_count bigint, "
    "is_suspicious boolean, ssid_bssid_count bigint",
    [by_day("window_start")],
    rebalanced=False,
)
GOLD_STATION_METRICS = TableLayout(
    "gold_station_metrics",
    "mac string, window_start timestamp_ntz, avg_rssi double, min_rssi int, max_rssi int, "
    "scan_count bigint, channel_count bigint, is_randomized boolean",
    [by_day("window_start")],
)

SSID_WINDOW_KEY = ["ssid", "window_start"]
METRIC_KEY = ["bssid", "ssid", "encryption", "channel", "window_start"]
METRIC_GRAIN = [
    "bssid",
    "ssid",
    "encryption",
    "is_open_network",
    "channel",
    "window_start",
]
# An SSID with more readings than this in one window is treated as skewed and split across tasks.
SKEW_THRESHOLD_READINGS = 250_000


def with_window(readings_df: DataFrame) -> DataFrame:
    """Add `window_start`, which is `received_at` truncated to the half hour."""
    return readings_df.withColumn("window_start", half_hour())


def has_twins(bssid_count_col: str) -> Column:
    """Return the evil-twin predicate: an SSID has multiple BSSIDs. A null count yields false."""
    return F.coalesce(F.col(bssid_count_col) > 1, F.lit(False))


def compute_window_stats(networks_df: DataFrame) -> DataFrame:
    """Compute signal statistics per access point, configuration and window.

    `scan_count` is the number of readings.
    """
    grouped = with_window(networks_df).groupBy(METRIC_GRAIN)
    return grouped.agg(*radio.signal_aggregates(), F.count("*").alias("scan_count"))


def count_bssids_per_ssid(windowed_df: DataFrame) -> DataFrame:
    """Count the distinct BSSIDs per visible SSID and window as `bssid_count`."""
    visible_df = windowed_df.filter(all_not_null(*SSID_WINDOW_KEY))
    return visible_df.groupBy(SSID_WINDOW_KEY).agg(
        F.count_distinct("bssid").alias("bssid_count")
    )


def compute_network_metrics(networks_df: DataFrame) -> DataFrame:
    """Compute gold metrics from silver. Hidden SSIDs and null timestamps get a null BSSID count.

    Most SSIDs have a single row per window, so only the rest are shuffled for counting.
    """
    stats_df = materialize(compute_window_stats(networks_df))
    duplicate_filter = Sieve.of_repeats(
        stats_df.select(SSID_WINDOW_KEY).filter(all_not_null(*SSID_WINDOW_KEY))
    )
    candidates_df = duplicate_filter.caught(stats_df)
    single_row_count = F.when(
        all_not_null(*SSID_WINDOW_KEY), all_not_null("bssid").cast("bigint")
    )
    unique_df = duplicate_filter.passed(stats_df).withColumn(
        "bssid_count", single_row_count
    )
    metrics_df = skew_aware_join(
        candidates_df, count_bssids_per_ssid(candidates_df), SSID_WINDOW_KEY, "left"
    ).unionByName(unique_df)
    return _flag_suspicious(metrics_df)


def compute_network_metrics_by_day(networks_df: DataFrame) -> DataFrame:
    """Compute the same rows as `compute_network_metrics` in one shuffle, clustered by day.

    Each output partition covers few days. `networks_df` is read several times, so it should be
    materialized.
    """
    readings_df = with_window(networks_df)
    row_count = networks_df.count()
    if row_count > SKEW_THRESHOLD_READINGS:
        hot_key_filter = Sieve.of_repeats(
            readings_df.select(SSID_WINDOW_KEY), SKEW_THRESHOLD_READINGS
        )
        if hot_key_filter.size():
            non_skewed_df = _compute_colocated_metrics(
                hot_key_filter.passed(readings_df), row_count
            )
            return non_skewed_df.union(
                compute_network_metrics(hot_key_filter.caught(readings_df))
            )
    return _compute_colocated_metrics(readings_df, row_count)


def _compute_colocated_metrics(readings_df: DataFrame, row_count: int) -> DataFrame:
    """Compute gold metrics with all readings for an SSID and window in the same partition."""
    partition_cols = {"_day": F.to_date("window_start"), "_name": F.hash("ssid")}
    # Sorting each access point's readings together makes the shuffle data compress much better.
    sorted_df = readings_df.select(*METRIC_GRAIN, "rssi").sortWithinPartitions(
        F.hash("bssid")
    )
    partitioned_df = repartition_by_range_bounded(
        sorted_df.withColumns(partition_cols),
        [*partition_cols, "window_start"],
        row_count,
    )
    # Spark optimizes that sort away unless an aggregate is order-dependent, as `first` is.
    stats_df = partitioned_df.groupBy(*partition_cols, *METRIC_KEY).agg(
        F.first("is_open_network").alias("is_open_network"),
        *radio.signal_aggregates(),
        F.count("*").alias("scan_count"),
    )
    ssid_window = Window.partitionBy("_name", "_day", *SSID_WINDOW_KEY)
    is_new_bssid = ~F.col("bssid").eqNullSafe(
        F.lag("bssid").over(ssid_window.orderBy("bssid"))
    )
    bssid_count = F.when(
        all_not_null(*SSID_WINDOW_KEY), F.count_if("_is_another").over(ssid_window)
    )
    metrics_df = stats_df.withColumn("_is_another", is_new_bssid).withColumn(
        "bssid_count", bssid_count
    )
    return _flag_suspicious(metrics_df)


def _flag_suspicious(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.select(
        *METRIC_GRAIN,
        "avg_rssi",
        "min_rssi",
        "max_rssi",
        "scan_count",
        has_twins("bssid_count").alias("is_suspicious"),
        F.col("bssid_count").alias("ssid_bssid_count"),
    )


def compute_station_metrics(stations_df: DataFrame) -> DataFrame:
    """Compute signal statistics per client device and window."""
    return (
        with_window(stations_df)
        .groupBy("mac", "window_start")
        .agg(
            *radio.signal_aggregates(),
            F.count("*").alias("scan_count"),
            F.count_distinct("channel").alias("channel_count"),
        )
        .withColumn("is_randomized", radio.is_randomized("mac"))
    )


def gold_network_metrics(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Rebuild silver, then the half-hour access-point metrics with their evil-twin flag.

    Readings are aggregated across all sensors, and SSIDs are case-sensitive. An access point that
    changes its SSID, channel or encryption within a window gets one row per configuration.
    """
    destination = resolve_output_folder(spark, destination)
    networks_df = silver_networks(spark, source, destination)
    with scratch_scope(spark):
        return publish(
            compute_network_metrics_by_day(networks_df),
            destination,
            GOLD_NETWORK_METRICS,
        )


def gold_station_metrics(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Rebuild and return the half-hour client device metrics.

    `scan_count` counts silver rows. `is_randomized` flags MAC addresses randomized for privacy,
    which cannot be tracked across days.
    """
    stations_df = STATIONS.clean(read_input(spark, source, "bronze_stations"))
    return publish(
        compute_station_metrics(stations_df), destination, GOLD_STATION_METRICS
    )
