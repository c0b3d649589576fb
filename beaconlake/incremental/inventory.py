"""Incrementally maintained inventory of all observed access points."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null
from beaconlake.incremental.deliveries import split_deliveries
from beaconlake.plans.silver import NETWORKS
from beaconlake.settings import resolve_time_list_setting
from beaconlake.sources.inputs import read_input
from beaconlake.sources.layouts import TableLayout, by_bucket
from beaconlake.sources.scratch import resolve_output_folder
from beaconlake.sources.tables import Table
from beaconlake.sources.upkeep import merge

# The structs start with the timestamp and id, so `max` selects the latest reading regardless of
# the order in which deliveries arrive.
AP_INVENTORY = TableLayout(
    "ap_inventory",
    "bssid string, first_seen timestamp_ntz, max_rssi int, "
    "latest struct<received_at:timestamp_ntz, id:bigint, channel:int, encryption:string>, "
    "latest_named struct<received_at:timestamp_ntz, id:bigint, ssid:string>",
    [by_bucket("bssid")],
    ["bssid"],
)


class Inventory:
    """One row per access point, with first-seen and last-seen times and latest configuration."""

    def __init__(self, spark: SparkSession, destination: str):
        self.table = Table(spark, destination, AP_INVENTORY)

    def apply(self, delivery: DataFrame) -> None:
        updates = NETWORKS.timed_sightings(delivery).select(
            "bssid",
            F.col("received_at").alias("first_seen"),
            F.col("rssi").alias("max_rssi"),
            F.struct("received_at", "id", "channel", "encryption").alias("latest"),
            F.when(all_not_null("ssid"), F.struct("received_at", "id", "ssid")).alias(
                "latest_named"
            ),
        )
        max_aggs = {
            name: F.max(name) for name in ("max_rssi", "latest", "latest_named")
        }
        merge(self.table, updates, {"first_seen": F.min("first_seen"), **max_aggs})

    def read(self) -> DataFrame:
        return self.table.read().select(
            "bssid",
            "latest_named.ssid",
            "latest.channel",
            "latest.encryption",
            "first_seen",
            F.col("latest.received_at").alias("last_seen"),
            "max_rssi",
        )


def ap_inventory_upsert(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    cutoffs: Sequence[datetime] | None = None,
) -> DataFrame:
    """Upsert the bronze history into the access point inventory in batches and return the result.

    Channel and encryption come from the latest reading, and the SSID from the latest reading in
    which it was not hidden.
    """
    cutoffs = resolve_time_list_setting("cutoffs", cutoffs)
    inventory = Inventory(spark, resolve_output_folder(spark, destination))
    for delivery in split_deliveries(
        read_input(spark, source, "bronze_networks"), cutoffs
    ):
        inventory.apply(delivery)
    return inventory.read()
