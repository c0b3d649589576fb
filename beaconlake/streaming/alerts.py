"""Access point alerts, raised as readings arrive and corrected for late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null
from beaconlake.lake import Lake
from beaconlake.operators.joins import skew_aware_join
from beaconlake.operators.ranking import top_two_per_key
from beaconlake.plans.gold import SSID_WINDOW_KEY, with_window
from beaconlake.plans.silver import NETWORKS
from beaconlake.security.twins import find_suspicious_windows
from beaconlake.security.verdicts import decided_labels, with_verdict_as_of
from beaconlake.sources.layouts import TableLayout, by_bucket, by_day
from beaconlake.sources.scratch import materialize
from beaconlake.sources.tables import Table
from beaconlake.sources.upkeep import (
    refresh_incrementally,
    insert_missing,
    min_by_aggs,
    merge,
)
from beaconlake.streaming.stream import Pace, Stream

FIRST_ANNOUNCEMENTS = TableLayout(
    "first_announcements",
    "ssid string, window_start timestamp_ntz, bssid string, received_at timestamp_ntz",
    [by_day("window_start")],
    [*SSID_WINDOW_KEY, "bssid"],
)
TWIN_ALERTS = TableLayout(
    "twin_alerts",
    "ssid string, window_start timestamp_ntz, first_bssid string, second_bssid string, "
    "alert_at timestamp_ntz, bssid_count bigint",
    [by_day("window_start")],
    SSID_WINDOW_KEY,
)
FIRST_SIGHTINGS = TableLayout(
    "first_sightings",
    "device_id string, bssid string, first_seen timestamp_ntz, id bigint, ssid string, rssi int",
    [by_bucket("bssid")],
    ["device_id", "bssid"],
)
WATCHLIST_ALERTS = TableLayout(
    "watchlist_alerts",
    "id bigint, scan_id bigint, bssid string, rssi int, received_at timestamp_ntz, label_id bigint",
    [by_day("received_at")],
    ["id", "scan_id", "received_at"],
)


def _build_alerts(announcements: DataFrame) -> DataFrame:
    sort_columns = ["received_at", "bssid"]
    first_two_df = top_two_per_key(
        announcements, SSID_WINDOW_KEY, order=sort_columns, fields=sort_columns
    )
    return first_two_df.join(
        find_suspicious_windows(announcements), SSID_WINDOW_KEY
    ).select(
        *SSID_WINDOW_KEY,
        F.col("best.bssid").alias("first_bssid"),
        F.col("second.bssid").alias("second_bssid"),
        F.col("second.received_at").alias("alert_at"),
        "bssid_count",
    )


def stream_twin_alerts(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    pace: Pace = Pace.REPLAY,
) -> DataFrame:
    """Alert as soon as a second access point advertises an SSID in the same 30-minute window.

    Access points are ordered by event time rather than arrival time, so a late reading may change
    which ones are reported as first and second.
    """
    stream = Stream(spark, "twin_alerts", source, destination, pace)
    announcements = Table(spark, stream.destination, FIRST_ANNOUNCEMENTS)
    alerts = Table(spark, stream.destination, TWIN_ALERTS)

    def process_batch(batch_df: DataFrame) -> None:
        merge(announcements, batch_df, {"received_at": F.min("received_at")})
        refresh_incrementally(
            announcements,
            alerts,
            groups=lambda changes: changes.select(SSID_WINDOW_KEY),
            derive=lambda groups: _build_alerts(announcements.matching(groups)),
        )

    ssid_readings = NETWORKS.timed_sightings(stream.read("bronze_networks")).filter(
        all_not_null("ssid")
    )
    stream.run(with_window(ssid_readings).select(announcements.columns), process_batch)
    return alerts.read()


def stream_first_sightings(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    pace: Pace = Pace.REPLAY,
) -> DataFrame:
    """Record the first sighting of each access point by each sensor.

    A reading's scan must be stored before the reading arrives, since it provides the sensor id.
    """
    stream = Stream(spark, "first_sightings", source, destination, pace)
    sightings = Table(spark, stream.destination, FIRST_SIGHTINGS)

    def process_batch(batch_df: DataFrame) -> None:
        sensor_readings = (
            Lake(spark, source)
            .locate(batch_df)
            .withColumnRenamed("received_at", "first_seen")
        )
        first_seen_aggs = min_by_aggs(
            ["first_seen", "id"], ["first_seen", "id", "ssid", "rssi"]
        )
        merge(sightings, sensor_readings, first_seen_aggs)

    stream.run(NETWORKS.timed_sightings(stream.read("bronze_networks")), process_batch)
    return sightings.read()


def stream_rogue_watchlist(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    pace: Pace = Pace.REPLAY,
) -> DataFrame:
    """Alert on every reading of an access point labeled rogue as of the reading's timestamp.

    Labels are reloaded for each micro-batch, so a new verdict takes effect without a restart.
    """
    stream = Stream(spark, "rogue_watchlist", source, destination, pace)
    alerts = Table(spark, stream.destination, WATCHLIST_ALERTS)

    def process_batch(batch_df: DataFrame) -> None:
        labels = Lake(spark, source).labels
        candidates = skew_aware_join(
            batch_df, decided_labels(labels).filter("is_rogue"), ["bssid"], "left_semi"
        )
        labeled_df = with_verdict_as_of(candidates, labels, "received_at")
        insert_missing(alerts, materialize(labeled_df.filter("is_rogue").distinct()))

    readings = NETWORKS.timed_sightings(stream.read("bronze_networks"))
    stream.run(
        readings.select("id", "scan_id", "bssid", "rssi", "received_at"), process_batch
    )
    return alerts.read()
