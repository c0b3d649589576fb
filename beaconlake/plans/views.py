"""Expose bronze, silver and gold tables as temporary views for Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from beaconlake.plans.gold import (
    GOLD_NETWORK_METRICS,
    GOLD_STATION_METRICS,
    gold_network_metrics,
)
from beaconlake.plans.silver import SILVER_NETWORKS, SILVER_STATIONS, silver_stations
from beaconlake.schemas import INPUTS
from beaconlake.sources.inputs import has_input, read_input
from beaconlake.sources.scratch import resolve_output_folder
from beaconlake.sources.tables import Table

PUBLISHED = (
    SILVER_NETWORKS,
    SILVER_STATIONS,
    GOLD_NETWORK_METRICS,
    GOLD_STATION_METRICS,
)


def register_views(spark: SparkSession, folder: str) -> None:
    """Register a temporary view for each raw, silver and gold table currently in the folder."""
    for name in INPUTS:
        if has_input(spark, folder, name):
            read_input(spark, folder, name).createOrReplaceTempView(name)
    for layout in PUBLISHED:
        table = Table(spark, folder, layout)
        if table.version > 0:
            table.read().createOrReplaceTempView(layout.name)


def run_sql(spark: SparkSession, source: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement on the raw, silver and gold tables of a folder."""
    register_views(spark, source)
    return spark.sql(statement)


def gold_table_roundtrip(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Smoke-test a destination: publish silver and gold, overwrite them, then read gold by name."""
    destination = resolve_output_folder(spark, destination)
    for _ in range(2):
        silver_stations(spark, source, destination)
        gold_network_metrics(spark, source, destination)
    register_views(spark, destination)
    return spark.table(GOLD_NETWORK_METRICS.name)
