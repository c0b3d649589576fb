"""Rogue access point classifier trained on analyst verdicts."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null, radio
from beaconlake.functions.clock import HOUR, MINUTE, seconds_between
from beaconlake.lake import Lake
from beaconlake.operators.joins import skew_aware_join
from beaconlake.operators.sessions import time_span_aggs
from beaconlake.security.verdicts import get_latest_verdicts
from beaconlake.sources.scratch import materialize

# BSSIDs ending in these digits, a quarter of the total, are held out for evaluation.
HELD_OUT_DIGITS = ("0", "1", "2", "3")
REGULARIZATION = 0.01
# Rounding the weights keeps scores reproducible, even though gradient summation order varies.
WEIGHT_DECIMALS = 4


def behaviour_features(networks: DataFrame) -> DataFrame:
    """Compute behavioural features per `bssid`, including comparisons with same-SSID peers."""
    ap_ssid_stats = materialize(
        networks.filter(radio.is_non_empty("bssid"))
        .groupBy("bssid", "ssid", radio.maker("bssid").alias("maker"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if("is_open_network").alias("open"),
            F.sum("rssi").alias("rssi_sum"),
            F.sum(F.col("rssi") * F.col("rssi")).alias("rssi_squares"),
            F.bit_or(F.when(radio.valid_channel(), radio.channel_bit())).alias(
                "channels"
            ),
            *time_span_aggs(),
        )
    )
    ssid_stats = ap_ssid_stats.groupBy("ssid").agg(
        F.count("*").alias("name_users"),
        F.sum("readings").alias("name_readings"),
        F.max("readings").alias("main_user_readings"),
        (F.sum("open") / F.sum("readings")).alias("name_open_share"),
        F.min("first_seen").alias("name_first_seen"),
    )
    vendor_stats = ap_ssid_stats.groupBy("ssid", "maker").agg(
        F.sum("readings").alias("maker_readings")
    )
    with_peer_stats = skew_aware_join(
        skew_aware_join(ap_ssid_stats, ssid_stats, ["ssid"], "left"),
        vendor_stats,
        ["ssid", "maker"],
        "left",
    )

    reading_count = F.sum("readings")
    mean_rssi = F.sum("rssi_sum") / reading_count
    features = {
        "volume": F.log(reading_count),
        "lifetime": F.log1p(
            seconds_between(F.min("first_seen"), F.max("last_seen")) / MINUTE
        ),
        "signal": mean_rssi,
        "signal_spread": F.sqrt(
            F.abs(F.sum("rssi_squares") / reading_count - mean_rssi * mean_rssi)
        ),
        "open_share": F.sum("open") / reading_count,
        "named_share": F.sum(F.when(all_not_null("ssid"), F.col("readings")))
        / reading_count,
        "name_count": F.log1p(F.count("ssid")),
        "channel_count": F.bit_count(F.bit_or("channels")),
        "is_randomized": radio.is_randomized("bssid"),
        "has_twin": F.max("name_users") > 1,
        "name_popularity": F.log(F.max("name_users")),
        "downgrade": F.max(
            F.col("open") / F.col("readings") - F.col("name_open_share")
        ),
        "lateness": F.log1p(
            F.max(seconds_between("name_first_seen", "first_seen")) / HOUR
        ),
        "maker_share": F.min(F.col("maker_readings") / F.col("name_readings")),
        "prominence": F.min(F.col("readings") / F.col("main_user_readings")),
    }
    return with_peer_stats.groupBy("bssid").agg(
        *(
            F.zeroifnull(expr.cast("double")).alias(name)
            for name, expr in features.items()
        )
    )


def fit_score_expression(training: DataFrame, feature_cols: list[str]) -> Column:
    """Fit a logistic regression for `label` and return its probability as a column expression.

    Falls back to the duplicate-SSID rule (`has_twin`) unless the training data has both classes.
    """
    if training.select("label").distinct().count() < 2:
        return F.col("has_twin")
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        training
    )
    model = LogisticRegression(regParam=REGULARIZATION).fit(
        assembled.select("features", F.col("label").cast("double"))
    )
    margin = F.lit(round(model.intercept, WEIGHT_DECIMALS))
    for name, weight in zip(feature_cols, model.coefficients.toArray().tolist()):
        margin += round(weight, WEIGHT_DECIMALS) * F.col(name)
    return 1 / (1 + F.exp(-margin))


def rogue_ap_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Train on analyst verdicts and assign every access point a rogue score from 0 to 1.

    The duplicate-SSID rule also flags every campus network, so the model considers how an access
    point differs from others with its SSID. Use the `is_held_out` rows for evaluation.
    """
    lake = Lake(spark, source)
    features = behaviour_features(lake.networks)
    labels = get_latest_verdicts(lake.labels).withColumnRenamed("is_rogue", "label")
    is_held_out = F.right("bssid", F.lit(1)).isin(*HELD_OUT_DIGITS)
    labelled = materialize(
        features.join(labels, "bssid", "left").withColumn("is_held_out", is_held_out)
    )
    training = labelled.filter(all_not_null("label") & ~F.col("is_held_out"))
    score = fit_score_expression(training, features.drop("bssid").columns)
    return labelled.select("bssid", "label", "is_held_out", score.alias("rogue_score"))
