"""Sensor outage detection: gaps of more than 30 minutes with no scans from a sensor."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null
from beaconlake.functions.clock import (
    seconds_interval,
    half_hour,
    timestamp_ntz_lit,
    seconds_between,
)
from beaconlake.operators.sessions import (
    SESSION_GAP,
    merge_span_aggs,
    time_span_aggs,
    with_session_number,
)
from beaconlake.operators.totals import union_by_name
from beaconlake.parallel import run_together
from beaconlake.sources.layouts import TableLayout, by_day
from beaconlake.sources.scratch import materialize
from beaconlake.sources.tables import Table
from beaconlake.sources.upkeep import swap
from beaconlake.streaming.stream import Pace, Stream

SENSOR_ACTIVITY = TableLayout(
    "sensor_activity",
    "device_id string, first_seen timestamp_ntz, last_seen timestamp_ntz, resumed_at timestamp_ntz",
    [by_day("resumed_at")],
    ["device_id", "first_seen"],
)
SENSOR_OUTAGES = TableLayout(
    "sensor_outages",
    "device_id string, silent_since timestamp_ntz, resumed_at timestamp_ntz, silent_seconds bigint",
    [by_day("resumed_at")],
    ["device_id", "silent_since"],
)


class OutageTracker:
    """Maintains outages and the active periods between them, without storing raw scans."""

    def __init__(self, spark: SparkSession, destination: str):
        self.activity = Table(spark, destination, SENSOR_ACTIVITY)
        self.outages = Table(spark, destination, SENSOR_OUTAGES)

    def apply(self, batch_df: DataFrame) -> None:
        """Process a micro-batch of raw scans idempotently."""
        scans = batch_df.filter(all_not_null("device_id", "received_at"))
        (earliest,) = scans.agg(F.min("received_at")).first()
        if earliest is None:
            return
        # Rows closed before the batch's earliest scan do not need to be recomputed.
        is_affected = F.isnull("resumed_at") | (
            F.col("resumed_at") >= timestamp_ntz_lit(earliest)
        )
        affected_periods, affected_outages = (
            table.from_day(earliest.date()).filter(is_affected)
            for table in (self.activity, self.outages)
        )
        spans = scans.groupBy("device_id", half_hour().alias("window_start")).agg(
            *time_span_aggs()
        )
        periods = materialize(
            _merge_active_periods(union_by_name(affected_periods, spans))
        )
        run_together(
            lambda: swap(self.activity, affected_periods, periods),
            lambda: swap(self.outages, affected_outages, _derive_outages(periods)),
        )

    def read(self) -> DataFrame:
        return self.outages.read()


def _merge_active_periods(spans: DataFrame) -> DataFrame:
    next_start = F.lead("first_seen").over(
        Window.partitionBy("device_id").orderBy("session")
    )
    return (
        with_session_number(spans, ["device_id"])
        .groupBy("device_id", "session")
        .agg(*merge_span_aggs())
        .withColumn("resumed_at", next_start)
    )


def _derive_outages(periods: DataFrame) -> DataFrame:
    """Derive outages, measuring ongoing ones up to the latest scan across all sensors."""
    (latest_scan_time,) = periods.agg(F.max("last_seen")).first()
    gap_end = F.coalesce("resumed_at", timestamp_ntz_lit(latest_scan_time))
    return periods.filter(
        gap_end > F.col("last_seen") + seconds_interval(SESSION_GAP)
    ).select(
        "device_id",
        F.col("last_seen").alias("silent_since"),
        "resumed_at",
        seconds_between("last_seen", gap_end).alias("silent_seconds"),
    )


def stream_sensor_silence(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    pace: Pace = Pace.REPLAY,
) -> DataFrame:
    """Track sensor outages and recoveries. A late-arriving scan may shorten or remove an outage.

    For an ongoing outage, `resumed_at` is null and the duration is measured up to the latest scan
    across all sensors.
    """
    stream = Stream(spark, "sensor_silence", source, destination, pace)
    tracker = OutageTracker(spark, stream.destination)
    stream.run(stream.read("bronze_scans"), tracker.apply)
    return tracker.read()
