"""The silver layer: valid, normalized readings, keeping the strongest per scan and address.

Step order affects the result. Readings are validated and deduplicated by raw address before
normalization, so two formats of the same address in a scan remain separate rows, and an address
containing only spaces is kept as an empty string.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake import schemas
from beaconlake.functions import radio
from beaconlake.operators.ranking import first_row_per_key
from beaconlake.operators.sieve import Sieve
from beaconlake.sources.inputs import read_as_stored
from beaconlake.sources.layouts import TableLayout
from beaconlake.sources.scratch import scratch_scope
from beaconlake.sources.tables import publish

# Silver is rebuilt and read in full, so it is written as is after deduplication, mostly in bronze
# order. Partitioning by day would require a shuffle of the largest table.
SILVER_NETWORKS = TableLayout(
    "silver_networks", f"{schemas.BRONZE_NETWORKS}, is_open_network boolean"
)
SILVER_STATIONS = TableLayout("silver_stations", schemas.BRONZE_STATIONS)


@dataclass(frozen=True)
class ReadingKind:
    """Cleaning rules for one kind of reading."""

    name: str
    address: str
    drops_broadcast: bool
    normalize: Callable[[DataFrame], DataFrame]
    silver: TableLayout

    @property
    def bronze(self) -> str:
        """The name of the raw table."""
        return f"bronze_{self.name}"

    def is_broadcast(self) -> Column:
        return F.lit(self.drops_broadcast) & (
            radio.trim_and_upper(self.address) == radio.BROADCAST_MAC
        )

    def is_valid(self) -> Column:
        """Return whether a raw reading passes silver validation; never null."""
        return (
            radio.is_non_empty(self.address) & radio.valid_rssi() & ~self.is_broadcast()
        )

    def valid(self, bronze: DataFrame) -> DataFrame:
        return bronze.filter(self.is_valid())

    def strongest(self, bronze: DataFrame) -> DataFrame:
        """Return the strongest valid reading per scan and raw address, before normalization."""
        return first_row_per_key(
            self.valid(bronze), ["scan_id", self.address], radio.rssi_desc_order()
        )

    def sightings(self, bronze: DataFrame) -> DataFrame:
        """Return all valid readings, normalized but not deduplicated; requires no shuffle."""
        return self.normalize(self.valid(bronze))

    def timed_sightings(self, bronze: DataFrame) -> DataFrame:
        """Return the `sightings` that have both an address and a timestamp."""
        return self.sightings(bronze).filter(
            radio.has_address_and_timestamp(self.address)
        )

    def clean(self, bronze: DataFrame) -> DataFrame:
        """Validate, deduplicate and normalize bronze readings into silver rows."""
        return self.normalize(self.strongest(bronze))

    def clean_in_place(self, bronze: DataFrame) -> DataFrame:
        """Return the same rows as `clean`, shuffling only potential duplicates.

        Other rows keep their order, which helps compression and aggregation. This reads bronze
        three times, so non-file sources, which could change between reads, fall back to `clean`.
        """
        if not bronze.inputFiles():
            return self.clean(bronze)
        valid = self.valid(bronze)
        dup_filter = Sieve.of_repeats(valid.select("scan_id", self.address))
        return self.normalize(dup_filter.passed(valid)).union(
            self.clean(dup_filter.caught(valid))
        )


def _normalize_networks(readings: DataFrame) -> DataFrame:
    normalized = readings.withColumns(
        {
            "ssid": radio.network_name("ssid"),
            "bssid": radio.trim_and_upper("bssid"),
            "encryption": radio.trim_and_upper("encryption"),
        }
    )
    return normalized.withColumn(
        "is_open_network", F.col("encryption").eqNullSafe(radio.OPEN)
    )


def _normalize_stations(readings: DataFrame) -> DataFrame:
    return readings.withColumn("mac", radio.trim_and_upper("mac"))


NETWORKS = ReadingKind("networks", "bssid", False, _normalize_networks, SILVER_NETWORKS)
STATIONS = ReadingKind("stations", "mac", True, _normalize_stations, SILVER_STATIONS)


def silver_networks(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Rebuild the cleaned access-point table and return its rows.

    The table is replaced in full, and only after the new rows are completely written. Readings
    with a null scan id or timestamp are retained.
    """
    bronze = read_as_stored(spark, source, "bronze_networks")
    with scratch_scope(spark):
        return publish(NETWORKS.clean_in_place(bronze), destination, SILVER_NETWORKS)


def silver_stations(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Rebuild the cleaned client-device table and return its rows.

    Applies the same rules as for access points, and also drops the broadcast address.
    """
    bronze = read_as_stored(spark, source, "bronze_stations")
    with scratch_scope(spark):
        return publish(STATIONS.clean_in_place(bronze), destination, SILVER_STATIONS)
