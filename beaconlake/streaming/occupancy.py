"""Streaming occupancy counts over a 30-minute sliding window."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions.clock import (
    HALF_HOUR,
    TEN_MINUTES,
    seconds_interval,
    floor_time,
)
from beaconlake.lake import Lake
from beaconlake.operators.joins import repartition_bounded, skew_aware_join
from beaconlake.plans.silver import STATIONS
from beaconlake.sources.layouts import TableLayout, by_day
from beaconlake.sources.scratch import materialize
from beaconlake.sources.tables import Table
from beaconlake.sources.upkeep import refresh_incrementally, merge
from beaconlake.streaming.stream import Pace, Stream

WINDOW_SECONDS = HALF_HOUR
SLOT_SECONDS = TEN_MINUTES

SLOT_OCCUPANTS = TableLayout(
    "slot_occupants",
    "device_id string, slot timestamp_ntz, mac string, rssi int",
    [by_day("slot")],
    ["device_id", "slot", "mac"],
)
SLIDING_OCCUPANCY = TableLayout(
    "sliding_occupancy",
    "device_id string, window_start timestamp_ntz, window_end timestamp_ntz, "
    "station_count bigint, max_rssi int",
    [by_day("window_start")],
    ["device_id", "window_start"],
)


def _explode_slot_offsets(time_column: str, direction: int) -> Column:
    """Explode a window into its slots (+1), or a slot into the windows that contain it (-1)."""
    offsets = range(0, WINDOW_SECONDS, SLOT_SECONDS)
    return F.explode(
        F.array(
            *(
                F.col(time_column) + seconds_interval(direction * offset)
                for offset in offsets
            )
        )
    )


def _with_windows(slots: DataFrame) -> DataFrame:
    return slots.withColumn("window_start", _explode_slot_offsets("slot", -1))


def _count_occupants(occupants: Table, windows: DataFrame) -> DataFrame:
    slots = windows.select(
        "device_id", _explode_slot_offsets("window_start", +1).alias("slot")
    )
    slot_occupants = materialize(occupants.matching(slots))
    clients = repartition_bounded(
        slot_occupants, ["device_id", "mac"], WINDOW_SECONDS // SLOT_SECONDS
    )
    counts = (
        _with_windows(clients)
        .groupBy("device_id", "window_start", "mac")
        .agg(F.max("rssi").alias("rssi"))
        .groupBy("device_id", "window_start")
        .agg(F.count("mac").alias("station_count"), F.max("rssi").alias("max_rssi"))
        .withColumn(
            "window_end", F.col("window_start") + seconds_interval(WINDOW_SECONDS)
        )
    )
    return skew_aware_join(counts, windows, windows.columns, "left_semi")


def stream_sliding_occupancy(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    pace: Pace = Pace.REPLAY,
) -> DataFrame:
    """Compute exact client counts per sensor over a 30-minute window sliding every 10 minutes.

    A reading's scan must be stored before the reading arrives, since it provides the sensor id.
    """
    stream = Stream(spark, "sliding_occupancy", source, destination, pace)
    occupants = Table(spark, stream.destination, SLOT_OCCUPANTS)
    counts = Table(spark, stream.destination, SLIDING_OCCUPANCY)

    def process_batch(batch_df: DataFrame) -> None:
        sensor_readings = materialize(
            Lake(spark, source).locate(batch_df).select(occupants.columns)
        )
        merge(occupants, sensor_readings, {"rssi": F.max("rssi")})
        refresh_incrementally(
            occupants,
            counts,
            groups=lambda changes: _with_windows(changes).select(
                *SLIDING_OCCUPANCY.key
            ),
            derive=lambda windows: _count_occupants(occupants, windows),
        )

    sightings = STATIONS.timed_sightings(stream.read("bronze_stations"))
    stream.run(
        sightings.withColumn("slot", floor_time("received_at", SLOT_SECONDS)),
        process_batch,
    )
    return counts.read()
