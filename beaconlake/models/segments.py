"""K-means segmentation of client devices, from transient to persistent."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import radio
from beaconlake.lake import Lake
from beaconlake.parallel import run_together
from beaconlake.plans.gold import with_window
from beaconlake.sources.scratch import materialize

SEGMENTS = 4
# k-means can converge to a poor local optimum, so try several seeds and keep the best fit.
SEEDS = (1, 2, 3, 4)
FEATURES = ["volume", "presence", "loyalty", "signal"]

Centre = list[float]


def station_behaviour(stations: DataFrame) -> DataFrame:
    """Compute reading, half-hour window and day counts, and the mean RSSI, per `mac`."""
    return (
        with_window(stations.filter(radio.has_address_and_timestamp("mac")))
        .groupBy("mac", F.to_date("received_at"))
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("window_start").alias("windows"),
            F.sum("rssi").alias("rssi_sum"),
        )
        .groupBy("mac")
        .agg(
            F.sum("readings").alias("reading_count"),
            F.sum("windows").alias("window_count"),
            F.count("*").alias("day_count"),
            (F.sum("rssi_sum") / F.sum("readings")).alias("avg_rssi"),
        )
    )


def with_standardized_features(behaviour: DataFrame) -> DataFrame:
    """Add the standardized `FEATURES` columns, setting constant features to 0."""
    raw_features = [
        F.log("reading_count"),
        F.log("window_count"),
        F.log("day_count"),
        F.col("avg_rssi"),
    ]
    feature_stats = behaviour.agg(
        *(
            F.struct(F.avg(value), F.stddev_pop(value), F.min(value) < F.max(value))
            for value in raw_features
        )
    ).first()
    scaled_features = [
        (value - mean) / stddev if has_variance else F.lit(0.0)
        for value, (mean, stddev, has_variance) in zip(raw_features, feature_stats)
    ]
    return behaviour.withColumns(dict(zip(FEATURES, scaled_features)))


def fit_centres(clients: DataFrame, k: int = SEGMENTS) -> list[Centre]:
    """Fit k-means centres and sort them from least to most frequently observed.

    With at most `k` distinct feature vectors, those vectors are used as the centres.
    """
    points = clients.select(FEATURES)
    centres = [list(row) for row in points.distinct().take(k + 1)]
    if len(centres) > k:
        centres = reseed_empty_segments(_fit_best_k_means(points, k), points, k)
    return sorted(centres, key=lambda centre: (sum(centre[:-1]), centre))


def nearest(centres: list[Centre]) -> Column:
    """Return a (`distance`, `segment`) struct for the centre closest to a row's features."""
    distances = (
        sum((F.col(name) - value) ** 2 for name, value in zip(FEATURES, centre))
        for centre in centres
    )
    candidates = (
        F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))
        for segment, distance in enumerate(distances)
    )
    return F.array_min(F.array(*candidates))


def _fit_best_k_means(points: DataFrame, k: int) -> list[Centre]:
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        points
    )
    estimators = (KMeans(k=k, seed=seed, maxIter=100, tol=1e-3) for seed in SEEDS)
    models = run_together(
        *(partial(estimator.fit, vectors) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def reseed_empty_segments(
    centres: list[Centre], points: DataFrame, k: int
) -> list[Centre]:
    """Reseed clusters that k-means left empty with the points furthest from any centre."""
    while True:
        assignments = points.withColumn("nearest", nearest(centres))
        non_empty_segments, furthest_point = assignments.agg(
            F.collect_set("nearest.segment"),
            F.max_by(F.array(*FEATURES), "nearest.distance"),
        ).first()
        if len(non_empty_segments) == k:
            return centres
        centres = [
            *(centres[segment] for segment in non_empty_segments),
            furthest_point,
        ]


def station_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster clients by behaviour into four segments, numbered from transient to persistent."""
    behaviour = materialize(station_behaviour(Lake(spark, source).stations))
    clients = with_standardized_features(behaviour)
    centres = fit_centres(clients)
    segment = nearest(centres)["segment"] if centres else F.lit(0)
    return clients.select(*behaviour.columns, segment.alias("segment"))
