"""Infer sensor proximity from observed access points, since the data contains no locations."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions.clock import HALF_HOUR, time_bucket_index
from beaconlake.lake import Lake, located_scans, with_device_id
from beaconlake.operators.graph import symmetrize_edges, connected_components
from beaconlake.operators.joins import skew_aware_join
from beaconlake.operators.nesting import with_lists
from beaconlake.operators.similarity import find_overlapping_sets, find_similar_sets
from beaconlake.plans.gold import with_window
from beaconlake.plans.silver import NETWORKS
from beaconlake.sources.scratch import materialize

ZONE_SIMILARITY = Fraction(1, 10)
SCAN_SIMILARITY = Fraction(1, 2)


def _get_sensor_bssid_sets(lake: Lake) -> DataFrame:
    sightings = with_device_id(lake.heard(NETWORKS), lake.scans)
    members = sightings.select(
        F.col("device_id").alias("owner"), F.col("bssid").alias("item")
    )
    return materialize(members.distinct())


def sensor_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count the shared access points for each pair of sensors with at least one in common.

    A `jaccard` near 1 indicates a redundant sensor; a low value indicates a neighbouring one.
    """
    return find_overlapping_sets(_get_sensor_bssid_sets(Lake(spark, source))).select(
        F.col("owner_a").alias("device_a"),
        F.col("owner_b").alias("device_b"),
        F.col("size_a").alias("count_a"),
        F.col("size_b").alias("count_b"),
        F.col("shared").alias("shared_count"),
        "jaccard",
    )


def sensor_zones(
    spark: SparkSession, source: str, similarity: Fraction = ZONE_SIMILARITY
) -> DataFrame:
    """Group sensors into physical zones using the connected components of a similarity graph.

    Two sensors are linked if the Jaccard similarity of their BSSID sets is at least `similarity`.
    Each zone is identified by its lowest sensor id, and an isolated sensor forms its own zone.
    """
    members = _get_sensor_bssid_sets(Lake(spark, source))
    pairs = find_similar_sets(members, similarity)
    edges = materialize(
        pairs.select(F.col("owner_a").alias("a"), F.col("owner_b").alias("b"))
    )
    return (
        members.select(F.col("owner").alias("node"))
        .distinct()
        .join(connected_components(edges), "node", "left")
        .join(symmetrize_edges(edges).groupBy("node").count(), "node", "left")
        .select(
            F.col("node").alias("device_id"),
            F.coalesce("component", "node").alias("zone_id"),
            F.coalesce("component_size", F.lit(1)).alias("zone_size"),
            F.zeroifnull("count").alias("link_count"),
        )
    )


def approx_similar_scans(
    spark: SparkSession, source: str, similarity: Fraction = SCAN_SIMILARITY
) -> DataFrame:
    """Find scans from different sensors with similar BSSID sets in the same half-hour window.

    Scans are joined only on their rarest BSSIDs (prefix filtering). Unlike locality-sensitive
    hashing, this has no false negatives.
    """
    lake = Lake(spark, source)
    scans = with_window(located_scans(lake.scans)).withColumnRenamed("scan_id", "owner")
    bssid_sets = with_lists(
        scans, "owner", lake.heard(NETWORKS).withColumnRenamed("scan_id", "owner")
    )
    item = F.concat_ws("@", "bssid", time_bucket_index("received_at", HALF_HOUR))
    sightings = bssid_sets.withColumn("bssid", F.explode("bssid"))
    members = sightings.select("owner", item.alias("item"), "device_id").distinct()
    # Sort so that repeated items are adjacent and compress well in files and shuffles.
    members = materialize(members.sortWithinPartitions("item", "device_id", "owner"))
    pairs = find_similar_sets(members, similarity, across="device_id")
    return skew_aware_join(
        pairs, scans.withColumnRenamed("owner", "owner_a"), ["owner_a"]
    ).select(
        F.col("owner_a").alias("scan_a"),
        F.col("owner_b").alias("scan_b"),
        "window_start",
        "jaccard",
    )
