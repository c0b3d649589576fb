"""Presence sessions: periods in which a client device is in range of any sensor."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconlake.functions.clock import seconds_interval
from beaconlake.operators.joins import skew_aware_join
from beaconlake.operators.sessions import (
    SESSION_GAP,
    merge_span_and_rssi_aggs,
    merge_span_aggs,
    aggregate_scan_spans,
    with_scan_counts,
    sessionize,
)
from beaconlake.operators.totals import union_by_name
from beaconlake.plans.silver import STATIONS
from beaconlake.sources.layouts import TableLayout, by_day, by_id_block
from beaconlake.sources.scratch import materialize
from beaconlake.sources.tables import IS_REMOVED, Table
from beaconlake.sources.upkeep import merge_mostly_new, swap
from beaconlake.streaming.stream import Pace, Stream

PRESENCE_SPANS = TableLayout(
    "presence_spans",
    "mac string, scan_id bigint, window_start timestamp_ntz, first_seen timestamp_ntz, "
    "last_seen timestamp_ntz, max_rssi int",
    [by_id_block("scan_id")],
    ["mac", "scan_id", "window_start"],
    rebalanced=False,
)
STATION_PRESENCE = TableLayout(
    "station_presence",
    "mac string, first_seen timestamp_ntz, last_seen timestamp_ntz, scan_count bigint, "
    "max_rssi int, tallies array<struct<earlier_window:timestamp_ntz, scans:bigint>>",
    [by_day("last_seen")],
    ["mac", "first_seen"],
)


class PresenceTracker:
    """Maintains presence sessions, extending and merging them as new readings arrive.

    Each session is updated incrementally from its stored scan counts, so the cost does not grow
    with session length. The spans table is only used to avoid double-counting scans.
    """

    def __init__(self, spark: SparkSession, destination: str):
        self.spans = Table(spark, destination, PRESENCE_SPANS)
        self.periods = Table(spark, destination, STATION_PRESENCE)

    def apply(self, batch_df: DataFrame) -> None:
        """Process a micro-batch of raw client readings idempotently."""
        new_spans = materialize(
            aggregate_scan_spans(STATIONS.timed_sightings(batch_df), ["mac"])
        )
        max_aggs = {name: F.max(name) for name in ("last_seen", "max_rssi")}
        merge_aggs = {"first_seen": F.min("first_seen"), **max_aggs}
        merge_mostly_new(self.spans, new_spans, merge_aggs)

        deltas = materialize(self._pending_tallies())
        affected_sessions = materialize(self._periods_near(deltas))
        scan_counts = union_by_name(
            affected_sessions.select("*", F.inline("tallies")), deltas
        )
        swap(
            self.periods,
            affected_sessions,
            sessionize(scan_counts, ["mac"]),
            self.spans.version,
        )

    def read(self) -> DataFrame:
        return self.periods.read().drop("tallies")

    def _pending_tallies(self) -> DataFrame:
        """Return count deltas for scans that changed since the last session update."""
        key = PRESENCE_SPANS.key
        changes = self.spans.changes_since(self.periods.version)
        current = self.spans.around(changes.select("scan_id"))
        deltas = changes.select(
            *key, F.when(F.col(IS_REMOVED), -1).otherwise(1).alias("growth")
        )
        spans = (
            union_by_name(current, deltas)
            .repartition("mac", "scan_id")
            .groupBy(*key)
            .agg(*merge_span_and_rssi_aggs(), F.sum("growth").alias("growth"))
            .withColumn(
                "changes", F.count("growth").over(Window.partitionBy("mac", "scan_id"))
            )
            .filter(F.col("changes") > 0)
            .drop("changes")
        )
        before = with_scan_counts(spans.filter(F.zeroifnull("growth") == 0), ["mac"])
        return with_scan_counts(spans, ["mac"]).union(
            before.withColumn("scans", -F.col("scans"))
        )

    def _periods_near(self, spans: DataFrame) -> DataFrame:
        """Return stored sessions within `SESSION_GAP` of each MAC's time range in `spans`."""
        gap = seconds_interval(SESSION_GAP)
        (first_day,) = spans.agg(F.to_date(F.min("first_seen") - gap)).first()
        recent_sessions = self.periods.from_day(first_day or date.max)
        time_ranges = spans.groupBy("mac").agg(
            F.struct(*merge_span_aggs()).alias("stretch")
        )
        return (
            skew_aware_join(recent_sessions, time_ranges, ["mac"])
            .filter(F.col("last_seen") >= F.col("stretch.first_seen") - gap)
            .filter(F.col("first_seen") <= F.col("stretch.last_seen") + gap)
            .select(self.periods.columns)
        )


def stream_station_presence(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    pace: Pace = Pace.REPLAY,
) -> DataFrame:
    """Track presence sessions per client. A late-arriving reading may merge two sessions.

    A gap of more than 30 minutes ends a session. Open sessions are included in the result.
    """
    stream = Stream(spark, "station_presence", source, destination, pace)
    tracker = PresenceTracker(spark, stream.destination)
    stream.run(stream.read("bronze_stations"), tracker.apply)
    return tracker.read()
