"""Scheduler entry point for merging one delivery into all incremental tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.incremental.inventory import Inventory
from beaconlake.incremental.layers import GoldMerge, SilverMerge
from beaconlake.operators.totals import union_by_name
from beaconlake.parallel import run_together
from beaconlake.plans.silver import STATIONS
from beaconlake.settings import require_settings
from beaconlake.sources.inputs import read_input
from beaconlake.sources.tables import IS_REMOVED


def merge_delivery(spark: SparkSession, delivery: str, destination: str) -> DataFrame:
    """Merge a source folder of new readings into silver, gold and the inventory.

    Returns the number of rows added to and removed from each table.
    """
    require_settings(delivery=delivery, destination=destination)
    networks = read_input(spark, delivery, "bronze_networks")
    stations = read_input(spark, delivery, "bronze_stations")
    gold = GoldMerge(spark, destination)
    inventory = Inventory(spark, destination)
    silver_stations = SilverMerge(spark, destination, STATIONS)
    versions = {
        job.table: job.table.version
        for job in (gold.silver, silver_stations, gold, inventory)
    }
    run_together(
        lambda: gold.apply(networks),
        lambda: inventory.apply(networks),
        lambda: silver_stations.apply(stations),
    )
    change_counts = (
        table.changes_since(version).agg(
            F.lit(table.layout.name).alias("table"),
            F.count_if(~F.col(IS_REMOVED)).alias("added_rows"),
            F.count_if(IS_REMOVED).alias("removed_rows"),
        )
        for table, version in versions.items()
    )
    return union_by_name(*change_counts)
