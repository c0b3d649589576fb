"""Client device counts, return cohorts and companion detection to correct for overcounting."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconlake.functions import radio
from beaconlake.lake import Lake, located_scans
from beaconlake.operators.joins import skew_aware_join
from beaconlake.operators.similarity import find_similar_sets
from beaconlake.operators.totals import sum_by_key
from beaconlake.plans.gold import with_window
from beaconlake.plans.silver import STATIONS
from beaconlake.sources.scratch import materialize

SENSOR_WINDOW_KEY = ["device_id", "window_start"]
COMPANION_SIMILARITY = Fraction(1, 2)
MIN_COMPANION_SCANS = 5


def read_scans_and_clients(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    """Return the scans and the distinct client MACs they detected, keyed by sensor and window.

    Both are read from bronze, since a stale published silver table would make new scans look empty.
    """
    lake = Lake(spark, source, published=False)
    scans = with_window(located_scans(lake.scans))
    sightings = skew_aware_join(lake.heard(STATIONS), scans, ["scan_id"])
    return (
        scans.select(SENSOR_WINDOW_KEY),
        sightings.select(*SENSOR_WINDOW_KEY, "mac").distinct(),
    )


def sensor_footfall(spark: SparkSession, source: str) -> DataFrame:
    """Count total, randomized-MAC and first-time clients at each sensor per 30-minute window.

    Clients are counted in the window of their scan. Windows with scans but no clients have zero
    counts; windows without scans are omitted.
    """
    scans, clients = read_scans_and_clients(spark, source)
    first_sightings = clients.groupBy("device_id", "mac").agg(
        F.min("window_start").alias("window_start")
    )
    one = F.lit(1)
    return sum_by_key(
        SENSOR_WINDOW_KEY,
        scans.select(*SENSOR_WINDOW_KEY, one.alias("scan_count")),
        clients.select(
            *SENSOR_WINDOW_KEY,
            one.alias("station_count"),
            F.when(radio.is_randomized("mac"), one).alias("randomized_count"),
        ),
        first_sightings.select(*SENSOR_WINDOW_KEY, one.alias("new_count")),
    )


def station_return_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Compute cohort retention: the share of each day's new clients that return on later days.

    Randomized MACs form separate cohorts, because those devices return with different addresses.
    """
    readings = Lake(spark, source).stations.filter(
        radio.has_address_and_timestamp("mac")
    )
    active_days = readings.select(
        "mac", F.to_date("received_at").alias("day")
    ).distinct()
    counts = (
        active_days.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("mac"))
        )
        .groupBy(
            "cohort_day",
            radio.is_randomized("mac").alias("is_randomized"),
            F.datediff("day", "cohort_day").alias("day_offset"),
        )
        .agg(F.count("*").alias("station_count"))
    )
    cohort_window = Window.partitionBy("cohort_day", "is_randomized").orderBy(
        "day_offset"
    )
    cohorts = counts.withColumn(
        "cohort_size", F.first("station_count").over(cohort_window)
    )
    return cohorts.withColumn(
        "return_share", F.col("station_count") / F.col("cohort_size")
    )


def station_companions(
    spark: SparkSession,
    source: str,
    min_similarity: Fraction = COMPANION_SIMILARITY,
    min_scans: int = MIN_COMPANION_SCANS,
) -> DataFrame:
    """Find pairs of clients that usually co-occur in scans, such as a person's phone and watch.

    A pair must share at least `min_scans` scans and have a Jaccard similarity of at least
    `min_similarity`. Footfall counts can treat such a pair as one visitor.
    """
    sightings = Lake(spark, source).heard(STATIONS)
    client_scans = sightings.select(
        F.col("mac").alias("owner"), F.col("scan_id").alias("item")
    )
    return find_similar_sets(
        materialize(client_scans.distinct()), min_similarity, min_shared=min_scans
    ).select(
        F.col("owner_a").alias("mac_a"),
        F.col("owner_b").alias("mac_b"),
        F.col("shared").alias("shared_scans"),
        "jaccard",
    )
