"""Channel congestion metrics for each sensor."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.functions import radio
from beaconlake.functions.clock import half_hour
from beaconlake.lake import Lake
from beaconlake.operators.totals import union_by_name

# A 2.4 GHz channel is 22 MHz wide and channels are 5 MHz apart, so four on each side interfere.
OVERLAP_DISTANCE = 4


def channel_load(spark: SparkSession, source: str) -> DataFrame:
    """Count APs, clients and overlapping APs per sensor, half-hour window and channel.

    Each radio is reduced to a bitmask of its channels, so all three distinct counts become plain
    counts over the same rows.
    """
    lake = Lake(spark, source)

    def build_channel_masks(
        readings: DataFrame, address_col: str, mask_col: str
    ) -> DataFrame:
        valid = readings.filter(
            radio.has_address_and_timestamp(address_col) & radio.valid_channel()
        )
        grouped = valid.groupBy(
            "device_id", half_hour().alias("window_start"), address_col
        )
        return grouped.agg(F.bit_or(radio.channel_bit()).alias(mask_col)).drop(
            address_col
        )

    def count_radios(mask_col: str, channel_mask: Column) -> Column:
        return F.sum(
            F.when(
                F.col(mask_col).bitwiseAND(channel_mask) != 0, F.col("count")
            ).otherwise(0)
        )

    usage = union_by_name(
        build_channel_masks(lake.sensor_networks, "bssid", "ap_channels"),
        build_channel_masks(lake.sensor_stations, "mac", "station_channels"),
    )
    channel_bit = radio.channel_bit()
    overlap_mask = F.shiftright(
        channel_bit * (2 ** (2 * OVERLAP_DISTANCE + 1) - 1), OVERLAP_DISTANCE
    )
    return (
        usage.groupBy(usage.columns)
        .count()
        .withColumn("channel", F.explode(F.lit(list(radio.CHANNELS))))
        .groupBy("device_id", "window_start", "channel")
        .agg(
            count_radios("ap_channels", channel_bit).alias("ap_count"),
            count_radios("station_channels", channel_bit).alias("station_count"),
            count_radios("ap_channels", overlap_mask).alias("overlapping_ap_count"),
        )
        .filter(F.col("ap_count") + F.col("station_count") > 0)
    )
