"""Estimation of each sensor's RSSI offset relative to other sensors."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.lake import Lake
from beaconlake.operators.joins import skew_aware_join, with_group_aggregates
from beaconlake.operators.similarity import collapse_equivalent_elements
from beaconlake.sources.scratch import materialize

# L2 penalty on a sensor's offset, per shared access point. It makes the optimum unique.
RIDGE = 0.1
TOLERANCE_DB = 0.04
REFERENCE_DBM = -70


def fit_offsets(
    signal_levels: DataFrame, ridge: float = RIDGE, tolerance: float = TOLERANCE_DB
) -> DataFrame:
    """Decompose each mean `rssi` into an access point level and a sensor `offset`.

    The least-squares equations are solved by Chebyshev iteration, one pass over the links per step.
    Their eigenvalues lie between `ridge` and `1 + ridge`, so the iteration count is independent of
    fleet size, and each offset's error is bounded by the largest residual divided by `ridge`.
    """
    ap_aggs = F.count("*").alias("sensors"), F.avg("rssi").alias("level")
    levels_with_stats = with_group_aggregates(
        materialize(signal_levels), ["bssid"], *ap_aggs
    )
    shared_levels = levels_with_stats.filter(F.col("sensors") > 1)
    state = materialize(
        shared_levels.groupBy("device_id").agg(
            F.count("*").alias("shared_count"),
            F.avg(F.col("rssi") - F.col("level")).alias("residual"),
            F.lit(0.0).alias("offset"),
            F.lit(0.0).alias("step"),
        )
    )
    links = materialize(
        collapse_equivalent_elements(
            shared_levels.select("bssid", "device_id"), "bssid", "device_id"
        )
    )

    residual, step = F.col("residual"), F.col("step")
    weights = _chebyshev_weights(ridge, 1 + ridge)
    while not state.filter(F.abs(residual) > tolerance * ridge).isEmpty():
        momentum, step_size = next(weights)
        with_steps = state.withColumn("step", momentum * step + step_size * residual)
        next_state = with_steps.join(
            _level_shifts(links, with_steps), "device_id"
        ).withColumns(
            {
                "offset": F.col("offset") + step,
                "residual": residual - (1 + ridge) * step + F.col("level_shift"),
            }
        )
        state = materialize(next_state.drop("level_shift"))
    return state.select("device_id", "shared_count", "offset")


def _chebyshev_weights(
    min_eigenvalue: float, max_eigenvalue: float
) -> Iterator[tuple[float, float]]:
    """Yield the weights of the previous step and of the residual for each iteration."""
    centre = (max_eigenvalue + min_eigenvalue) / 2
    radius = (max_eigenvalue - min_eigenvalue) / 2
    yield 0.0, 1 / centre
    ratio = radius / centre
    while True:
        previous_ratio = ratio
        ratio = 1 / (2 * centre / radius - ratio)
        yield previous_ratio * ratio, 2 * ratio / radius


def _level_shifts(links: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute the drop in each sensor's mean access point level after applying every `step`."""
    steps = skew_aware_join(links, sensors.select("device_id", "step"), ["device_id"])
    ap_shifts = steps.groupBy("bssid").agg(F.avg("step").alias("shift"))
    mean_shift = F.sum(F.col("copies") * F.col("shift")) / F.sum("copies")
    link_shifts = skew_aware_join(links, ap_shifts, ["bssid"])
    return link_shifts.groupBy("device_id").agg(mean_shift.alias("level_shift"))


def sensor_rssi_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Estimate RSSI offsets from shared access points to make readings comparable across sensors.

    `reference_reading` is what the sensor would report for a signal of -70 dBm. Sensors that share
    no access point cannot be compared and are excluded.
    """
    return fit_offsets(Lake(spark, source).signal_levels).select(
        "device_id",
        "shared_count",
        F.col("offset").alias("offset_db"),
        (REFERENCE_DBM + F.col("offset")).alias("reference_reading"),
    )
