"""Identify likely rogue access points among those that share an SSID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null, radio
from beaconlake.functions.clock import DAY, seconds_interval
from beaconlake.lake import Lake
from beaconlake.operators.joins import filter_by_min_group_size, skew_aware_join
from beaconlake.operators.ranking import first_row_per_key, top_two_per_key
from beaconlake.operators.sessions import merge_span_aggs, time_span_aggs
from beaconlake.operators.similarity import compute_union_sizes
from beaconlake.plans.gold import SSID_WINDOW_KEY
from beaconlake.plans.silver import NETWORKS
from beaconlake.security.twins import aggregate_announcements, find_suspicious_windows
from beaconlake.sources.scratch import materialize

INCUMBENCY_SECONDS = DAY
MIN_LURE_SSIDS = 3

SCAN_SSID_KEY = ["scan_id", "ssid"]
SUSPECT_KEY = ["ssid", "bssid"]


def new_twin_bssids(
    spark: SparkSession, source: str, incumbency_seconds: int = INCUMBENCY_SECONDS
) -> DataFrame:
    """Find BSSIDs that began advertising an SSID at least `incumbency_seconds` after its incumbent.

    The incumbent is the first BSSID that the sensor observed with that SSID. A new BSSID from the
    same vendor may be legitimate; an open one from a different vendor is unlikely to be.
    """
    readings = Lake(spark, source).sensor_networks
    bssid_spans = materialize(
        readings.filter(radio.has_address_and_timestamp("bssid") & all_not_null("ssid"))
        .groupBy("device_id", "ssid", "bssid")
        .agg(*time_span_aggs(), F.bool_or("is_open_network").alias("was_open"))
    )
    sensor_ssid_key = ["device_id", "ssid"]
    incumbents = first_row_per_key(
        bssid_spans, sensor_ssid_key, ["first_seen", "bssid"]
    ).select(
        *sensor_ssid_key,
        F.col("bssid").alias("incumbent_bssid"),
        F.col("first_seen").alias("incumbent_since"),
    )
    return (
        skew_aware_join(bssid_spans, incumbents, sensor_ssid_key)
        .filter(
            F.col("first_seen")
            >= F.col("incumbent_since") + seconds_interval(incumbency_seconds)
        )
        .select(
            *sensor_ssid_key,
            "bssid",
            "first_seen",
            "last_seen",
            "incumbent_bssid",
            "incumbent_since",
            (radio.maker("bssid") == radio.maker("incumbent_bssid")).alias(
                "same_maker"
            ),
            "was_open",
        )
    )


def _find_mixed_encryption_aps(lake: Lake) -> DataFrame:
    """Return the access points of SSIDs seen both open and secured in one scan, a rare case."""
    is_open = F.col("is_open_network")
    is_valid = (
        all_not_null(*SCAN_SSID_KEY)
        & radio.is_non_empty("bssid")
        & (is_open | radio.is_secured())
    )
    mixed_ssids = (
        lake.sightings(NETWORKS)
        .filter(is_valid)
        .groupBy(SCAN_SSID_KEY)
        .agg((F.bool_or(is_open) & F.bool_or(~is_open)).alias("is_mixed"))
        .filter("is_mixed")
    )
    return (
        skew_aware_join(
            lake.networks.filter(is_valid),
            materialize(mixed_ssids),
            SCAN_SSID_KEY,
            "left_semi",
        )
        .groupBy(*SCAN_SSID_KEY, "bssid", is_open)
        .agg(F.max("rssi").alias("rssi"), *time_span_aggs())
    )


def encryption_downgrade_twins(spark: SparkSession, source: str) -> DataFrame:
    """Find open access points that share an SSID with a secured one (a rival) in the same scan.

    To avoid a pairwise join of open and secured access points, RSSI is compared using only the two
    strongest secured ones, and `rival_count` is derived from the size of a set union.
    """
    mixed_aps = materialize(_find_mixed_encryption_aps(Lake(spark, source)))
    secured = mixed_aps.filter(~F.col("is_open_network"))
    strongest = top_two_per_key(
        secured, SCAN_SSID_KEY, [F.desc("rssi"), "bssid"], ["bssid", "rssi"]
    )
    rival = F.when(F.col("best.bssid") != F.col("bssid"), F.col("best")).otherwise(
        F.col("second")
    )
    suspects = skew_aware_join(
        mixed_aps.filter("is_open_network"), strongest, SCAN_SSID_KEY
    ).filter(rival.isNotNull())
    # A BSSID seen both open and secured is in the secured set, but must not count as its own rival.
    also_secured = secured.select(*SCAN_SSID_KEY, "bssid", F.lit(1).alias("itself"))
    suspects = materialize(
        skew_aware_join(suspects, also_secured, [*SCAN_SSID_KEY, "bssid"], "left")
        .withColumn("is_stronger", F.col("rssi") > rival["rssi"])
        .drop("best", "second")
    )

    suspect_stats = suspects.groupBy(SUSPECT_KEY).agg(
        F.count("*").alias("scan_count"),
        F.count_if("is_stronger").alias("stronger_scan_count"),
        F.zeroifnull(F.max("itself")).alias("itself"),
        *merge_span_aggs(),
    )
    secured_counts = compute_union_sizes(
        suspects.select(
            F.struct(*SUSPECT_KEY).alias("owner"),
            F.struct(*SCAN_SSID_KEY).alias("group"),
        ),
        secured.select(
            F.struct(*SCAN_SSID_KEY).alias("group"),
            F.struct(*SUSPECT_KEY).alias("member"),
        ),
    )
    return skew_aware_join(
        suspect_stats, secured_counts.select("owner.*", "size"), SUSPECT_KEY
    ).select(
        *SUSPECT_KEY,
        "scan_count",
        "stronger_scan_count",
        (F.col("size") - F.col("itself")).alias("rival_count"),
        "first_seen",
        "last_seen",
    )


def multi_ssid_bssids(
    spark: SparkSession, source: str, min_ssids: int = MIN_LURE_SSIDS
) -> DataFrame:
    """Find access points that advertise several SSIDs in one half-hour window, as honeypots do.

    `borrowed_count` is the number of those SSIDs that another access point uses in the same window.
    """
    readings = Lake(spark, source).networks.filter(radio.is_non_empty("bssid"))
    announcements = materialize(aggregate_announcements(readings))
    bssid_window_key = ["bssid", "window_start"]
    suspects = filter_by_min_group_size(min_ssids, announcements, bssid_window_key)
    return (
        skew_aware_join(
            suspects, find_suspicious_windows(announcements), SSID_WINDOW_KEY, "left"
        )
        .groupBy(bssid_window_key)
        .agg(
            F.count("*").alias("ssid_count"),
            F.sort_array(F.collect_list("ssid")).alias("ssids"),
            F.count("bssid_count").alias("borrowed_count"),
            F.bool_or("was_open").alias("was_open"),
        )
    )
