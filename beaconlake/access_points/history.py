"""Access point history: hidden SSID resolution, configuration changes and daily churn."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconlake.functions import all_not_null, radio
from beaconlake.lake import Lake
from beaconlake.operators.ranking import first_row_per_key
from beaconlake.operators.sequences import as_of_join
from beaconlake.plans.gold import with_window
from beaconlake.sources.layouts import TableLayout
from beaconlake.sources.scratch import materialize
from beaconlake.sources.tables import publish

AP_CONFIG_HISTORY = TableLayout(
    "ap_config_history",
    "bssid string, version int, ssid string, channel int, encryption string, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, window_count bigint",
)
AP_CONFIG_COLUMNS = ["ssid", "channel", "encryption"]


def hidden_ssid_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each hidden-network reading to the last known SSID of its access point.

    The as-of join matches readings from any sensor with unlimited lookback, but never later ones.
    """
    readings = Lake(spark, source).networks.filter(
        radio.has_address_and_timestamp("bssid")
    )
    readings = materialize(readings.select("id", "bssid", "ssid", "received_at"))
    resolved = as_of_join(
        readings.filter(F.isnull("ssid")),
        readings.filter(all_not_null("ssid")),
        ["bssid"],
        "received_at",
        ["received_at", "id", "ssid"],
    )
    return resolved.select(
        "id",
        "bssid",
        "received_at",
        F.col("match.ssid").alias("resolved_ssid"),
        F.col("match.received_at").alias("named_at"),
    )


def ap_config_history(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 history of each access point's SSID, channel and encryption.

    Each half-hour window uses its most frequent configuration, so an outlier reading does not
    create a new version.
    """
    readings = Lake(spark, source).networks.filter(
        radio.has_address_and_timestamp("bssid")
    )
    counts = (
        with_window(readings)
        .groupBy("bssid", "window_start", *AP_CONFIG_COLUMNS)
        .agg(F.count("*").alias("votes"), F.min("id").alias("first_id"))
    )
    configs = first_row_per_key(
        counts, ["bssid", "window_start"], [F.desc("votes"), "first_id"]
    )

    ap_window = Window.partitionBy("bssid").orderBy("window_start")
    config = F.struct(*AP_CONFIG_COLUMNS)
    history = (
        configs.withColumn(
            "is_change", ~config.eqNullSafe(F.lag(config).over(ap_window))
        )
        .withColumn("version", F.count_if("is_change").over(ap_window).cast("int"))
        .groupBy("bssid", "version", *AP_CONFIG_COLUMNS)
        .agg(
            F.min("window_start").alias("valid_from"),
            F.count("*").alias("window_count"),
        )
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("bssid").orderBy("version"))
    return publish(
        history.withColumn("valid_to", valid_to), destination, AP_CONFIG_HISTORY
    )


def ap_churn_daily(spark: SparkSession, source: str) -> DataFrame:
    """Count access points per day: active, new, returning, and churned since the previous day."""
    readings = Lake(spark, source).networks.filter(
        radio.has_address_and_timestamp("bssid")
    )
    active_days = readings.select(
        "bssid", F.to_date("received_at").alias("day")
    ).distinct()
    ap_window = Window.partitionBy("bssid").orderBy("day")
    gap_days = F.datediff("day", F.lag("day").over(ap_window))
    is_active_next_day = F.lead("day").over(ap_window).eqNullSafe(F.date_add("day", 1))
    states = active_days.select(
        "day",
        F.when(gap_days.isNull(), "new").when(gap_days > 1, "returned").alias("today"),
        F.when(~is_active_next_day, "gone").alias("tomorrow"),
    )
    return (
        states.select(
            "day", F.posexplode(F.array("today", "tomorrow")).alias("ahead", "state")
        )
        .groupBy(F.date_add("day", "ahead").alias("day"))
        .agg(
            F.count_if(F.col("ahead") == 0).alias("active_count"),
            *(
                F.count_if(F.col("state") == state).alias(f"{state}_count")
                for state in ("new", "returned", "gone")
            ),
        )
        .filter(F.col("active_count") > 0)
    )
