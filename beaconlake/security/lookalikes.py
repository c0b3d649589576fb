"""Detect SSIDs that differ only by case or by one character, which the evil twin check misses."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null
from beaconlake.lake import Lake
from beaconlake.operators.joins import (
    filter_by_min_group_size,
    skew_aware_join,
    repartition_fixed,
    tiled_join,
    with_group_aggregates,
)
from beaconlake.sources.scratch import materialize


def ascii_lower(col_name: str) -> Column:
    return F.translate(col_name, ascii_uppercase, ascii_lowercase)


def explode_ssid_patterns(ssids: DataFrame) -> DataFrame:
    """Explode each row by the hashed `pattern` values of its `ssid`, used as blocking keys.

    A pattern is either the lowercased SSID or the text on both sides of a wildcard that replaces
    or inserts one character. Lookalikes always share one: `cafe` and `caffe` both yield `caf?e`.
    """
    ssid, position = F.col("ssid"), F.col("place")
    suffix = F.substr(ssid, position + F.col("replaced") + 1)
    edit_patterns = (
        repartition_fixed(ssids, [F.xxhash64(ssid)])
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.length(ssid))))
        .withColumn("replaced", F.explode(F.lit([0, 1])))
        .filter(position + F.col("replaced") <= F.length(ssid))
        .select(
            *ssids.columns, F.xxhash64(F.left(ssid, position), suffix).alias("pattern")
        )
    )
    return edit_patterns.union(ssids.select("*", F.xxhash64(ascii_lower("ssid"))))


def get_candidate_sightings(sightings: DataFrame) -> DataFrame:
    """Return the distinct (`scan_id`, `pattern`, `ssid`) rows that could form a lookalike pair.

    Across the fleet, a popular SSID has a lookalike for nearly every one of its patterns. It is
    therefore only looked up in scans that contain a rarer SSID with the same pattern.
    """
    patterns = materialize(explode_ssid_patterns(sightings.groupBy("ssid").count()))
    shared_patterns = materialize(filter_by_min_group_size(2, patterns, ["pattern"]))
    top_ssid = F.max_by("ssid", F.struct("count", "ssid")).alias("popular")
    rare_ssids = with_group_aggregates(shared_patterns, ["pattern"], top_ssid).filter(
        "ssid != popular"
    )
    rare_sightings = materialize(
        skew_aware_join(sightings, materialize(rare_ssids), ["ssid"])
    )
    lookup_keys = rare_sightings.select(
        "scan_id", "pattern", F.col("popular").alias("ssid")
    )
    popular_sightings = skew_aware_join(
        lookup_keys.distinct(), sightings, ["scan_id", "ssid"]
    )
    return popular_sightings.union(
        rare_sightings.select(popular_sightings.columns)
    ).distinct()


def lookalike_ssids(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of nearly identical SSIDs and count the scans that contain both.

    SSIDs are joined on scan and pattern, so the join produces only lookalike pairs no matter how
    many SSIDs a scan contains. Each pair is then verified by comparing the actual strings.
    """
    readings = Lake(spark, source).networks.filter(all_not_null("scan_id", "ssid"))
    sightings = materialize(
        get_candidate_sightings(materialize(readings.select("scan_id", "ssid")))
    )
    join_sides = (
        sightings.withColumnRenamed("ssid", alias) for alias in ("ssid_a", "ssid_b")
    )
    match_kind = F.when(ascii_lower("ssid_a") == ascii_lower("ssid_b"), "case").when(
        F.levenshtein("ssid_a", "ssid_b", 1) == 1, "edit"
    )
    return (
        tiled_join(*join_sides, ["scan_id", "pattern"])
        .filter(F.col("ssid_a") < F.col("ssid_b"))
        .groupBy("ssid_a", "ssid_b")
        .agg(match_kind.alias("kind"), F.count_distinct("scan_id").alias("scan_count"))
        .filter(all_not_null("kind"))
    )
