"""Tests for the physical plan properties that determine whether a job scales."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.lake import Lake
from beaconlake.operators.joins import with_group_aggregates
from beaconlake.plans.silver import NETWORKS
from beaconlake.quality.profile import bronze_row_counts


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def scaled_down(spark) -> Iterator[SparkSession]:
    """Yield a session with lowered size thresholds so small inputs are planned like large ones."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def test_silver_pushes_down_filters_and_deduplicates_before_single_shuffle(
    scaled_down, awkward
):
    plan = get_executed_plan(Lake(scaled_down, awkward).networks)
    _, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle
    assert "GreaterThanOrEqual(rssi,-120)" in before_shuffle


def test_lake_heard_avoids_shuffle_and_prunes_to_three_columns(scaled_down, awkward):
    plan = get_executed_plan(Lake(scaled_down, awkward).heard(NETWORKS))
    assert (
        "Exchange" not in plan
        and "struct<scan_id:bigint,bssid:string,rssi:int>" in plan
    )


def test_row_counts_read_one_column_per_table_without_joins(scaled_down, awkward):
    plan = get_executed_plan(bronze_row_counts(scaled_down, awkward))
    assert "Join" not in plan and plan.count("struct<scan_id:bigint>") == 2


def test_with_group_aggregates_uses_skew_join_for_hot_key(scaled_down):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    df = scaled_down.range(60_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id")
    )
    assert "skew=true" in get_executed_plan(
        with_group_aggregates(df, ["key"], F.count("*"))
    )
