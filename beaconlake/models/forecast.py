"""Footfall forecasting."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions.clock import (
    DAY,
    HALF_HOUR,
    timestamp_ntz_lit,
    time_bucket_index,
)
from beaconlake.operators.joins import skew_aware_join
from beaconlake.operators.totals import sum_by_key
from beaconlake.settings import resolve_time_setting
from beaconlake.sources.scratch import materialize
from beaconlake.stations.footfall import SENSOR_WINDOW_KEY, read_scans_and_clients

SLOTS_PER_DAY = DAY // HALF_HOUR


def _half_hour_slot() -> Column:
    return F.pmod(time_bucket_index("window_start", HALF_HOUR), SLOTS_PER_DAY).cast(
        "int"
    )


def fit_daily_profile(history: DataFrame) -> list[float]:
    """Return the fleet's mean count for each of 48 daily slots, shrunk towards the global mean."""
    totals = [0] * SLOTS_PER_DAY
    window_counts = [0] * SLOTS_PER_DAY
    slot_stats = history.groupBy(_half_hour_slot()).agg(
        F.sum("station_count"), F.count("*")
    )
    for slot, total, count in slot_stats.collect():
        totals[slot], window_counts[slot] = total, count
    global_mean = sum(totals) / max(sum(window_counts), 1)
    return [
        (total + global_mean) / (count + 1)
        for total, count in zip(totals, window_counts)
    ]


def forecast_counts(history: DataFrame, future: DataFrame) -> DataFrame:
    """Add `predicted_count` to future windows by scaling the fleet's daily profile per sensor.

    Both factors are smoothed, so a slot or sensor without history falls back to the fleet's mean.
    """
    # Decimal sums are order-independent, which keeps the forecast deterministic.
    baseline = F.get(F.lit(fit_daily_profile(history)), _half_hour_slot()).cast(
        "decimal(18, 4)"
    )
    scale_factor = (F.sum("station_count") + 1) / (F.sum(baseline).cast("double") + 1)
    sensor_factors = history.groupBy("device_id").agg(scale_factor.alias("busyness"))
    predicted = baseline * F.coalesce("busyness", F.lit(1.0))
    joined = skew_aware_join(future, sensor_factors, ["device_id"], "left")
    return joined.select(*future.columns, predicted.alias("predicted_count"))


def footfall_forecast(
    spark: SparkSession, source: str, start: datetime | None = None
) -> DataFrame:
    """Return forecast and actual client counts per sensor and half hour from `start` onwards."""
    start = resolve_time_setting("forecast_start", start)
    scans, clients = read_scans_and_clients(spark, source)
    client_counts = clients.select(*SENSOR_WINDOW_KEY, F.lit(1).alias("station_count"))
    counts = materialize(sum_by_key(SENSOR_WINDOW_KEY, scans, client_counts))
    is_history = F.col("window_start") < timestamp_ntz_lit(start)
    return forecast_counts(counts.filter(is_history), counts.filter(~is_history))
