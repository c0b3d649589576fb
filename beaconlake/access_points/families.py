"""Group access points into families connected by shared SSIDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import radio
from beaconlake.lake import Lake
from beaconlake.operators.graph import connected_components
from beaconlake.operators.joins import skew_aware_join, with_group_aggregates
from beaconlake.sources.scratch import materialize


def network_families(spark: SparkSession, source: str) -> DataFrame:
    """Group access points transitively by shared SSID, to track rogue devices across identities.

    Connected components runs on a graph of SSIDs, linked only by access points that use more than
    one. This keeps the graph small: an SSID shared by millions of access points is a single node.
    """
    readings = Lake(spark, source).networks.filter(radio.is_non_empty("bssid"))
    ap_ssids = materialize(readings.select("bssid", "ssid").distinct())
    ap_nodes = ap_ssids.groupBy("bssid").agg(F.min("ssid").alias("node"))
    edges = (
        skew_aware_join(ap_ssids, ap_nodes, ["bssid"])
        .select("ssid", "node")
        .toDF("a", "b")
    )

    is_hidden = F.isnull("node")
    members = skew_aware_join(
        ap_nodes, connected_components(edges), ["node"], "left"
    ).select(
        "bssid",
        F.struct(is_hidden, F.coalesce("component", "node", "bssid")).alias("family"),
        F.coalesce("component_size", F.when(is_hidden, 0).otherwise(1)).alias(
            "ssid_count"
        ),
    )
    family_aggs = F.min("bssid").alias("family_id"), F.count("*").alias("bssid_count")
    families = with_group_aggregates(materialize(members), ["family"], *family_aggs)
    return families.select("bssid", "family_id", "bssid_count", "ssid_count")
