"""Client device visits and movements between sensors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconlake.functions import radio
from beaconlake.functions.clock import (
    HALF_HOUR,
    TEN_MINUTES,
    time_bucket_index,
    seconds_between,
)
from beaconlake.lake import Lake
from beaconlake.operators.ranking import first_row_per_key
from beaconlake.operators.sessions import (
    aggregate_scan_spans,
    with_scan_counts,
    sessionize,
)

MAX_SLOTS_PER_MOVE = HALF_HOUR // TEN_MINUTES


def station_visits(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize readings into visits per client and sensor, splitting on gaps over 30 minutes."""
    readings = Lake(spark, source).sensor_stations.filter(
        radio.has_address_and_timestamp("mac")
    )
    session_key = ["device_id", "mac"]
    scan_spans = with_scan_counts(
        aggregate_scan_spans(readings, session_key), session_key
    )
    return sessionize(scan_spans, session_key).select(
        *session_key,
        F.col("session").cast("int").alias("visit_number"),
        F.col("first_seen").alias("visit_start"),
        F.col("last_seen").alias("visit_end"),
        seconds_between("first_seen", "last_seen").alias("dwell_seconds"),
        "scan_count",
        "max_rssi",
    )


def station_movements(spark: SparkSession, source: str) -> DataFrame:
    """Count client moves from one sensor to another within 30 minutes.

    In each 10-minute slot, a client is assigned to the sensor with the strongest RSSI.
    """
    readings = Lake(spark, source).sensor_stations.filter(
        radio.has_address_and_timestamp("mac")
    )
    slot_readings = readings.withColumn(
        "slot", time_bucket_index("received_at", TEN_MINUTES)
    )
    client_window = Window.partitionBy("mac").orderBy("slot")
    transitions = first_row_per_key(
        slot_readings, ["mac", "slot"], radio.rssi_desc_order()
    ).select(
        "mac",
        F.lag("device_id").over(client_window).alias("from_device"),
        F.col("device_id").alias("to_device"),
        (F.col("slot") - F.lag("slot").over(client_window)).alias("slots"),
    )
    routes = (
        transitions.filter(F.col("from_device") != F.col("to_device"))
        .filter(F.col("slots") <= MAX_SLOTS_PER_MOVE)
        .groupBy("from_device", "to_device")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("mac").alias("station_count"),
        )
    )
    total_departures = F.sum("move_count").over(Window.partitionBy("from_device"))
    return routes.withColumn("share", F.col("move_count") / total_departures)
