"""Upload data quality checks: referential integrity, duplicate uploads and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null
from beaconlake.functions.clock import (
    HALF_HOUR,
    MICROS_PER_SECOND,
    seconds_interval,
    half_hour,
    micros_between,
)
from beaconlake.functions.hashing import set_fingerprint
from beaconlake.lake import located_scans
from beaconlake.operators.joins import repartition_bounded, skew_aware_join
from beaconlake.operators.quantiles import high_cardinality_percentile
from beaconlake.operators.sequences import as_of_join
from beaconlake.operators.totals import sum_by_key
from beaconlake.plans.archive import deduplicate_scans
from beaconlake.schemas import NETWORK_FIELDS
from beaconlake.sources.inputs import read_bronze
from beaconlake.sources.scratch import materialize

RESEND_SECONDS = 120


def bronze_link_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find the scan ids of orphaned readings, and scans missing network or station readings.

    The archive silently drops orphaned readings. Readings with a null scan id are reported in a
    single row.
    """
    bronze = read_bronze(spark, source)

    def count_distinct_readings(readings: DataFrame, count_col: str) -> DataFrame:
        ids = repartition_bounded(readings.select("scan_id", "id"), ["scan_id", "id"])
        return ids.distinct().groupBy("scan_id").agg(F.count("*").alias(count_col))

    counts = sum_by_key(
        ["scan_id"],
        count_distinct_readings(bronze.networks, "network_rows"),
        count_distinct_readings(bronze.stations, "station_rows"),
    )
    scans = deduplicate_scans(bronze.scans).withColumn("has_scan", F.lit(True))
    joined = scans.join(counts, "scan_id", "full").select(
        "scan_id",
        all_not_null("has_scan").alias("has_scan"),
        "device_id",
        F.zeroifnull("network_rows").alias("network_rows"),
        F.zeroifnull("station_rows").alias("station_rows"),
    )
    return joined.filter(
        ~F.col("has_scan") | (F.least("network_rows", "station_rows") == 0)
    )


def resent_scans(
    spark: SparkSession, source: str, within_seconds: int = RESEND_SECONDS
) -> DataFrame:
    """Find scans whose raw network readings duplicate a recent scan from the same sensor.

    Contents are compared by fingerprint and the earliest match is found with an as-of join, so a
    sensor that keeps resending one upload is no more expensive to process than any other.
    """
    bronze = read_bronze(spark, source)
    readings = bronze.networks.filter(all_not_null("scan_id")).select(
        "scan_id", *NETWORK_FIELDS
    )
    fingerprint = set_fingerprint(*NETWORK_FIELDS)
    fingerprints = (
        readings.distinct().groupBy("scan_id").agg(fingerprint.alias("content"))
    )
    scans = materialize(located_scans(bronze.scans).join(fingerprints, "scan_id"))
    matched = as_of_join(
        scans,
        scans,
        ["device_id", "content"],
        F.col("received_at") - seconds_interval(within_seconds),
        ["received_at", "scan_id"],
        forward=True,
    )
    return matched.filter(F.col("match.scan_id") != F.col("scan_id")).select(
        "scan_id",
        "device_id",
        F.col("match.scan_id").alias("original_scan_id"),
        F.col("content.size").alias("entry_count"),
    )


def late_arrival_report(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the arrival lag between scans and their readings, per sensor and reading type.

    A half-hourly archive or a watermarked stream would miss late-arriving readings.
    """
    bronze = read_bronze(spark, source)
    networks, stations = (
        readings.filter(all_not_null("received_at"))
        .select(F.lit(name).alias("source"), "id", "scan_id", "received_at")
        .distinct()
        for name, readings in (
            ("networks", bronze.networks),
            ("stations", bronze.stations),
        )
    )
    scans = deduplicate_scans(bronze.scans.filter(all_not_null("received_at")))
    joined = skew_aware_join(
        networks.union(stations),
        scans.withColumnRenamed("received_at", "scanned_at"),
        ["scan_id"],
    )
    keys = ["source", "device_id"]
    lags = materialize(
        joined.groupBy(
            *keys, micros_between("scanned_at", "received_at").alias("lag")
        ).agg(
            F.count("*").alias("frequency"),
            F.count_if(half_hour("scanned_at") != half_hour()).alias("moved"),
        )
    )
    is_late = F.col("lag") > HALF_HOUR * MICROS_PER_SECOND
    totals = lags.groupBy(keys).agg(
        F.sum("frequency").alias("row_count"),
        F.sum("moved").alias("other_window_count"),
        F.sum(F.when(is_late, F.col("frequency")).otherwise(0)).alias(
            "over_30_minutes_count"
        ),
        (F.max("lag") / MICROS_PER_SECOND).alias("max_lag_seconds"),
    )
    p99_lags = high_cardinality_percentile(
        lags, keys, "lag", 99, band_width=MICROS_PER_SECOND
    ).select(*keys, (F.col("percentile") / MICROS_PER_SECOND).alias("p99_lag_seconds"))
    return skew_aware_join(totals, p99_lags, keys, match_nulls=True)
