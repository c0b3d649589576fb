"""Relative positions of sensors and access points, estimated from RSSI alone.

RSSI carries no information about distant locations, so each neighbourhood has its own map,
identified by the sensor at its origin. Coordinates are determined only up to rotation and
reflection, and distances are only as accurate as the path-loss model.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null
from beaconlake.lake import Lake
from beaconlake.operators.joins import (
    skew_aware_join,
    repartition_fixed,
    with_group_aggregates,
)
from beaconlake.operators.ranking import first_row_per_key
from beaconlake.operators.totals import union_by_name
from beaconlake.sources.scratch import materialize

# The log-distance path-loss model, with values typical of 2.4 GHz indoors.
RSSI_AT_ONE_METRE = -40
LOSS_DB_PER_DECADE = 30
MIN_DISTANCE_M = 0.1
BEARINGS = 36

MAP_SENSOR_KEYS = ["map_id", "device_id"]


def build_local_maps(signal_levels: DataFrame) -> DataFrame:
    """Assign each sensor's signal levels to local maps, and add `range_m` to the access point.

    Each shared access point votes for its lowest sensor ID, and a sensor's primary map (`is_home`)
    is the one with most of its votes. An origin sensor with another primary map appears on both.
    """
    ap_aggs = F.min("device_id").alias("map_id"), (F.count("*") > 1).alias("is_shared")
    votes = (
        with_group_aggregates(signal_levels, ["bssid"], *ap_aggs)
        .groupBy(MAP_SENSOR_KEYS)
        .agg(F.sum(F.when(F.col("is_shared"), F.col("reading_count"))).alias("votes"))
    )
    memberships = (
        first_row_per_key(votes, ["device_id"], [F.desc("votes"), "map_id"])
        .select(
            "map_id",
            F.posexplode(F.array("device_id", "map_id")).alias("role", "device_id"),
        )
        .groupBy(MAP_SENSOR_KEYS)
        .agg((F.min("role") == 0).alias("is_home"))
    )
    range_m = F.pow(10, (RSSI_AT_ONE_METRE - F.col("rssi")) / LOSS_DB_PER_DECADE)
    return skew_aware_join(
        signal_levels.withColumn("range_m", range_m), memberships, ["device_id"]
    )


def estimate_sensor_positions(links: DataFrame) -> DataFrame:
    """Estimate `x_m` and `y_m` per map and sensor from distances to three landmark sensors.

    The first landmark is the origin, the sensor furthest from it defines the x axis, and the one
    furthest from that axis defines the positive y direction (Faloutsos and Lin, "FastMap", 1995).
    """
    x = F.col("x_m")
    height = F.col("height")
    radius = F.col("radius")
    origin_links = links.filter(F.col("device_id") == F.col("map_id"))
    sensors = materialize(
        _estimate_landmark_distances(links, origin_links).withColumnRenamed(
            "separation", "radius"
        )
    )

    x_projection = F.try_divide(_inner_product(), F.col("landmark.radius"))
    sensors = materialize(
        _with_furthest_landmark(sensors, "radius", links)
        .select(*sensors.columns, _clamp(x_projection, radius).alias("x_m"))
        .withColumn("height", F.sqrt(radius * radius - x * x))
    )
    y_projection = F.try_divide(
        _inner_product() - x * F.col("landmark.x_m"), F.col("landmark.height")
    )
    with_landmark = _with_furthest_landmark(sensors, "height", links)
    return with_landmark.select(
        *MAP_SENSOR_KEYS, "x_m", _clamp(y_projection, height).alias("y_m")
    )


def estimate_ap_positions(links: DataFrame, sensors: DataFrame) -> DataFrame:
    """Locate each access point by its range from the nearest sensor and the best-fitting bearing.

    A grid search over bearings takes one pass and avoids local optima. If all bearings fit equally
    well, as they do for a single sensor, the direction is unknown and the coordinates are null.
    """
    located_links = skew_aware_join(links, sensors, MAP_SENSOR_KEYS)
    nearest = first_row_per_key(
        located_links.filter("is_home"), ["bssid"], ["range_m", "device_id"]
    ).select(
        "map_id",
        "bssid",
        F.struct("device_id", "range_m", "x_m", "y_m").alias("nearest"),
    )
    angle = F.col("bearing") * (2 * math.pi / BEARINGS)
    x = F.col("nearest.x_m") + F.col("nearest.range_m") * F.cos(angle)
    y = F.col("nearest.y_m") + F.col("nearest.range_m") * F.sin(angle)
    distance = F.greatest(
        F.hypot(x - F.col("x_m"), y - F.col("y_m")), F.lit(MIN_DISTANCE_M)
    )
    error_db = LOSS_DB_PER_DECADE * F.log10(distance / F.col("range_m"))
    weight = F.when(all_not_null("y_m", "nearest.y_m"), F.col("reading_count"))
    rmse = F.sqrt(F.sum(weight * error_db**2) / F.sum(weight))
    best_bearings = (
        repartition_fixed(
            skew_aware_join(located_links, nearest, ["map_id", "bssid"]),
            ["bssid", "device_id"],
        )
        .withColumn("bearing", F.explode(F.lit(list(range(BEARINGS)))))
        .groupBy("map_id", "bssid", "nearest", "bearing")
        .agg(F.count("*").alias("sensor_count"), F.round(rmse, 3).alias("misfit_db"))
        .groupBy("map_id", "bssid", "nearest", "sensor_count")
        .agg(
            F.min_by("bearing", F.struct("misfit_db", "bearing")).alias("bearing"),
            F.max("misfit_db").alias("worst_misfit_db"),
            F.min("misfit_db").alias("misfit_db"),
        )
    )
    has_direction = F.col("misfit_db") < F.col("worst_misfit_db")
    return best_bearings.select(
        "map_id",
        "bssid",
        F.when(has_direction, x).alias("x_m"),
        F.when(has_direction, y).alias("y_m"),
        F.col("nearest.device_id").alias("nearest_device"),
        "nearest.range_m",
        "sensor_count",
        "misfit_db",
    )


def _estimate_landmark_distances(
    links: DataFrame, landmark_links: DataFrame
) -> DataFrame:
    """Estimate each sensor's distance to its map's landmark, if they share an access point.

    Assuming access points lie in all directions, the ranges from two sensors differ by their
    separation times a cosine, whose mean square is one half.
    """
    landmark_ranges = landmark_links.select(
        "map_id", "bssid", F.struct("range_m", "reading_count").alias("landmark")
    )
    weight = F.least("reading_count", "landmark.reading_count")
    sum_of_squares = F.sum(weight * (F.col("range_m") - F.col("landmark.range_m")) ** 2)
    return (
        skew_aware_join(links, landmark_ranges, ["map_id", "bssid"])
        .groupBy(MAP_SENSOR_KEYS)
        .agg(F.sqrt(2 * sum_of_squares / F.sum(weight)).alias("separation"))
    )


def _with_furthest_landmark(
    sensors: DataFrame, distance_col: str, links: DataFrame
) -> DataFrame:
    """Add the map's sensor with the largest `distance_col` as `landmark`, and its `separation`."""
    furthest = first_row_per_key(
        sensors, ["map_id"], [F.desc(distance_col), "device_id"]
    )
    separations = _estimate_landmark_distances(
        links, skew_aware_join(links, furthest, MAP_SENSOR_KEYS, "left_semi")
    )
    landmarks = furthest.select("map_id", F.struct("*").alias("landmark"))
    return skew_aware_join(
        sensors.join(separations, MAP_SENSOR_KEYS, "left"), landmarks, ["map_id"]
    )


def _inner_product() -> Column:
    """Compute the inner product of the sensor and landmark positions by the law of cosines."""
    return (
        F.col("radius") ** 2 + F.col("landmark.radius") ** 2 - F.col("separation") ** 2
    ) / 2


def _clamp(coordinate: Column, limit: Column) -> Column:
    """Clamp a coordinate to [-limit, limit].

    A null coordinate, from a sensor out of the landmark's range, stays null unless `limit` is 0.
    """
    clamped = F.least(F.greatest(coordinate, -limit), limit)
    return F.when(limit == 0, 0.0).when(
        coordinate.isNotNull() & limit.isNotNull(), clamped
    )


def ap_relative_positions(spark: SparkSession, source: str) -> DataFrame:
    """Estimate sensor and access point positions on local maps to help locate rogue access points.

    `sensor_count` indicates how reliable an access point's position is: one sensor gives only its
    `range_m`, and two leave a reflection ambiguity. Undetermined coordinates are null.
    `misfit_db` is the weighted RMSE between the observed RSSI and that implied by the position.
    """
    links = materialize(
        build_local_maps(materialize(Lake(spark, source).signal_levels))
    )
    sensors = materialize(estimate_sensor_positions(links))

    def to_output_schema(df: DataFrame, kind: str, id_col: str) -> DataFrame:
        other_cols = df.drop("map_id", id_col).columns
        return df.select(
            "map_id",
            F.lit(kind).alias("kind"),
            F.col(id_col).alias("name"),
            *other_cols
        )

    return union_by_name(
        to_output_schema(sensors, "sensor", "device_id"),
        to_output_schema(
            estimate_ap_positions(links, sensors), "access_point", "bssid"
        ),
    )
