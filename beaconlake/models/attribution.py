"""Attribution of scans to sensors using RSSI fingerprints."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null, radio
from beaconlake.functions.clock import timestamp_ntz_lit
from beaconlake.lake import Lake
from beaconlake.operators.joins import skew_aware_join
from beaconlake.operators.ranking import first_row_per_key
from beaconlake.plans.archive import deduplicate_scans
from beaconlake.settings import resolve_time_setting
from beaconlake.sources.scratch import materialize

SIGNAL_BAND_DB = 4
ANY_BAND = -1
# Without a signal band, a BSSID only identifies the site, so it should act as a tiebreaker.
ANY_BAND_WEIGHT = 0.1
FEATURE_KEYS = ["bssid", "band"]


def _extract_features(readings: DataFrame) -> DataFrame:
    """Explode each reading into two features: (BSSID, signal band) and (BSSID, `ANY_BAND`)."""
    band = F.floor(radio.weakness() / SIGNAL_BAND_DB)
    return readings.withColumn("band", F.explode(F.array(band, F.lit(ANY_BAND))))


def fit_fingerprints(readings: DataFrame) -> DataFrame:
    """Return the most frequent sensor per feature, with a `weight` based on the feature's purity.

    The model has one row per feature, so an access point detected by every sensor costs no more
    than any other; its weight is just close to zero.
    """
    counts = _extract_features(readings).groupBy(*FEATURE_KEYS, "device_id").count()
    purity = F.max("count") / (F.sum("count") + 1)
    band_weight = F.when(F.col("band") == ANY_BAND, ANY_BAND_WEIGHT).otherwise(1.0)
    return counts.groupBy(FEATURE_KEYS).agg(
        F.max_by("device_id", F.struct("count", "device_id")).alias("predicted_device"),
        (band_weight * purity * purity).cast("decimal(8, 7)").alias("weight"),
    )


def attribute_scans(readings: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Predict each scan's sensor by weighted vote, or null if none of its features is known."""
    votes = (
        skew_aware_join(_extract_features(readings), fingerprints, FEATURE_KEYS, "left")
        .groupBy("scan_id", "device_id", "predicted_device")
        .agg(F.sum("weight").alias("votes"))
    )
    return first_row_per_key(
        votes, ["scan_id"], [F.desc("votes"), "predicted_device"]
    ).drop("votes")


def scan_sensor_attribution(
    spark: SparkSession, source: str, history_end: datetime | None = None
) -> DataFrame:
    """Train on scans with a `device_id` before `history_end`, and predict the sensor for the rest.

    This imputes missing sensor IDs. A prediction that differs from `device_id` suggests a swap.
    """
    lake = Lake(spark, source)
    history_end = resolve_time_setting("history_end", history_end)
    is_history = all_not_null("received_at") & (
        F.col("received_at") < timestamp_ntz_lit(history_end)
    )
    scans = deduplicate_scans(lake.scans).select(
        "scan_id",
        "device_id",
        (is_history & all_not_null("device_id")).alias("is_training"),
    )
    networks = lake.networks.filter(radio.is_non_empty("bssid")).select(
        "scan_id", "bssid", "rssi"
    )
    readings = materialize(skew_aware_join(networks, scans, ["scan_id"]))
    training = readings.filter("is_training")

    reading_counts = training.groupBy("device_id").count()
    (most_active_device,) = reading_counts.agg(
        F.max_by("device_id", F.struct("count", "device_id"))
    ).first()
    predictions = attribute_scans(
        readings.filter(~F.col("is_training")), fit_fingerprints(training)
    )
    return predictions.withColumn(
        "predicted_device", F.coalesce("predicted_device", F.lit(most_active_device))
    )
