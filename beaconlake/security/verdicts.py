"""Use analyst verdicts on access points to triage alerts and find potentially exposed clients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import ColumnOrName, all_not_null, radio
from beaconlake.functions.clock import HALF_HOUR, seconds_interval
from beaconlake.lake import Lake
from beaconlake.operators.joins import skew_aware_join, tiled_join
from beaconlake.operators.ranking import first_row_per_key
from beaconlake.operators.sequences import as_of_join
from beaconlake.operators.sessions import merge_span_aggs, time_span_aggs
from beaconlake.plans.gold import SSID_WINDOW_KEY
from beaconlake.security.twins import aggregate_announcements, find_suspicious_windows
from beaconlake.sources.scratch import materialize


def decided_labels(labels: DataFrame) -> DataFrame:
    """Return the labels that have a BSSID, verdict and timestamp, with the BSSID normalized."""
    valid_labels = labels.filter(all_not_null("bssid", "is_rogue", "labelled_at"))
    return valid_labels.withColumn("bssid", radio.trim_and_upper("bssid"))


def get_latest_verdicts(labels: DataFrame) -> DataFrame:
    """Return the latest `is_rogue` verdict for each `bssid`."""
    order_by = [F.desc("labelled_at"), F.desc("label_id")]
    return first_row_per_key(decided_labels(labels), ["bssid"], order_by).select(
        "bssid", "is_rogue"
    )


def with_verdict_as_of(
    df: DataFrame, labels: DataFrame, as_of: ColumnOrName
) -> DataFrame:
    """Add `label_id` and `is_rogue` from the verdict in effect at `as_of`, or nulls if none was."""
    label_cols = ["labelled_at", "label_id", "is_rogue"]
    joined = as_of_join(df, decided_labels(labels), ["bssid"], as_of, label_cols)
    return joined.select(*df.columns, "match.label_id", "match.is_rogue")


def twin_alert_triage(spark: SparkSession, source: str) -> DataFrame:
    """Classify each flagged access point as rogue, cleared or unreviewed as of its window's end.

    The result is point-in-time correct: later verdicts never change an earlier window.
    """
    lake = Lake(spark, source)
    announcements = materialize(
        aggregate_announcements(lake.networks).select(*SSID_WINDOW_KEY, "bssid")
    )
    flagged = skew_aware_join(
        announcements,
        find_suspicious_windows(announcements),
        SSID_WINDOW_KEY,
        "left_semi",
    )
    cutoff_time = (
        F.col("window_start")
        + seconds_interval(HALF_HOUR)
        - F.expr("INTERVAL 1 MICROSECOND")
    )
    is_rogue = F.col("is_rogue")
    verdict = (
        F.when(is_rogue, "rogue").when(~is_rogue, "cleared").otherwise("unreviewed")
    )
    labelled = with_verdict_as_of(flagged, lake.labels, cutoff_time)
    return labelled.select(*flagged.columns, "label_id", verdict.alias("verdict"))


def stations_near_rogues(spark: SparkSession, source: str) -> DataFrame:
    """Find client devices seen in the same scan and on the same channel as a known rogue.

    These are the devices to check after an incident. An access point is a known rogue if its latest
    verdict marks it as one.
    """
    lake = Lake(spark, source)
    join_keys = ["scan_id", "channel"]
    rogues = get_latest_verdicts(lake.labels).filter(
        F.col("is_rogue") & radio.is_non_empty("bssid")
    )
    rogue_readings = skew_aware_join(lake.networks, rogues, ["bssid"]).filter(
        all_not_null(*join_keys)
    )
    beacons = materialize(rogue_readings.select(*join_keys, "bssid").distinct())
    clients = materialize(
        skew_aware_join(
            lake.stations.filter(radio.is_non_empty("mac")),
            beacons,
            join_keys,
            "left_semi",
        )
        .groupBy(*join_keys, "mac")
        .agg(*time_span_aggs())
    )
    return (
        tiled_join(beacons, clients, join_keys)
        .groupBy("bssid", "mac")
        .agg(F.count_distinct("scan_id").alias("scan_count"), *merge_span_aggs())
    )
