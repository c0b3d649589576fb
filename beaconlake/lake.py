"""Input datasets for reports and models."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null, radio
from beaconlake.functions.clock import cast_timestamps_to_ntz
from beaconlake.operators.joins import skew_aware_join
from beaconlake.operators.ranges import build_range_filter
from beaconlake.plans.archive import deduplicate_scans
from beaconlake.plans.gold import GOLD_NETWORK_METRICS, compute_network_metrics
from beaconlake.plans.silver import NETWORKS, STATIONS, ReadingKind
from beaconlake.settings import get_env_setting, require_settings
from beaconlake.sources.inputs import read_input
from beaconlake.sources.layouts import TableLayout
from beaconlake.sources.scratch import materialize
from beaconlake.sources.tables import Table


def with_device_id(readings: DataFrame, scans: DataFrame) -> DataFrame:
    """Join readings to their scans to add `device_id`, dropping readings without one."""
    sensors = scans.filter(all_not_null("device_id")).select(
        F.col("id").alias("scan_id"), "device_id"
    )
    return skew_aware_join(readings, sensors.distinct(), ["scan_id"])


def located_scans(scans: DataFrame) -> DataFrame:
    """Return deduplicated scans with a non-null `device_id` and `received_at`."""
    return deduplicate_scans(scans.filter(all_not_null("device_id", "received_at")))


class Lake:
    """Read access to a folder of bronze tables and the silver and gold data derived from them.

    Silver and gold are derived from bronze at query time, so all inputs are equally fresh. With
    `published`, any tables that a refresh has written to the folder are read instead, which is
    cheaper but omits newer rows. It defaults to whether BEACONLAKE_READ_PUBLISHED is `true`.
    """

    def __init__(self, spark: SparkSession, folder: str, published: bool | None = None):
        require_settings(source=folder)
        self.spark = spark
        self.folder = folder
        default_published = get_env_setting("read_published") == "true"
        self.published = default_published if published is None else published

    @property
    def scans(self) -> DataFrame:
        return self.raw("bronze_scans")

    @property
    def labels(self) -> DataFrame:
        return self.raw("ap_labels")

    @property
    def networks(self) -> DataFrame:
        return self._silver(NETWORKS, NETWORKS.clean)

    @property
    def stations(self) -> DataFrame:
        return self._silver(STATIONS, STATIONS.clean)

    @property
    def network_metrics(self) -> DataFrame:
        return self._published_or(
            GOLD_NETWORK_METRICS, lambda: compute_network_metrics(self.networks)
        )

    @property
    def sensor_networks(self) -> DataFrame:
        return with_device_id(self.networks, self.scans)

    @property
    def sensor_stations(self) -> DataFrame:
        return with_device_id(self.stations, self.scans)

    @property
    def signal_levels(self) -> DataFrame:
        """All-time mean `rssi` and `reading_count` per sensor and access point."""
        grouped = self.sensor_networks.filter(radio.is_non_empty("bssid")).groupBy(
            "device_id", "bssid"
        )
        return grouped.agg(
            F.avg("rssi").alias("rssi"), F.count("*").alias("reading_count")
        )

    def stored_networks_and_metrics(self) -> tuple[DataFrame, DataFrame]:
        """Return `networks` and `network_metrics`, materialized to avoid recomputation."""
        silver = self._silver(
            NETWORKS, lambda raw: materialize(NETWORKS.clean_in_place(raw))
        )
        return silver, self._published_or(
            GOLD_NETWORK_METRICS, lambda: materialize(compute_network_metrics(silver))
        )

    def raw(self, table: str) -> DataFrame:
        return read_input(self.spark, self.folder, table)

    def locate(self, delivery: DataFrame) -> DataFrame:
        """Apply `with_device_id` to a delivery, reading only scans within its scan id ranges."""
        range_filter = build_range_filter(
            delivery.select(F.col("scan_id").alias("id")), "id"
        )
        return with_device_id(delivery, self.scans.filter(range_filter))

    def sightings(self, kind: ReadingKind) -> DataFrame:
        """Return the silver rows without a shuffle; weaker duplicate readings may be included."""
        return self._silver(kind, kind.sightings)

    def heard(self, kind: ReadingKind) -> DataFrame:
        """Return pairs of scan id and non-empty address, possibly with duplicates."""
        valid = self.sightings(kind).filter(
            all_not_null("scan_id") & radio.is_non_empty(kind.address)
        )
        return valid.select("scan_id", kind.address)

    def _silver(
        self, kind: ReadingKind, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return self._published_or(kind.silver, lambda: transform(self.raw(kind.bronze)))

    def _published_or(
        self, layout: TableLayout, fallback: Callable[[], DataFrame]
    ) -> DataFrame:
        if (
            self.published
            and (table := Table(self.spark, self.folder, layout)).version > 0
        ):
            return cast_timestamps_to_ntz(table.read())
        return fallback()
