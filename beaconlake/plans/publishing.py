"""Publish silver and gold tables to the Spark catalog and list expired folders."""

from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from beaconlake.plans.refresh import Refresh
from beaconlake.settings import require_settings
from beaconlake.sources.filesystem import Folder
from beaconlake.sources.inputs import read_as_stored
from beaconlake.sources.swaps import REPLACED
from beaconlake.sources.tables import COMMITS_DIR, list_expired_paths


class Layer(Enum):
    SILVER = "silver"
    GOLD = "gold"


def refresh_layer(
    spark: SparkSession, layer: Layer, database: str, destination: str, source: str = ""
) -> DataFrame:
    """Rebuild either silver or gold, publish it to a catalog database, and list expired folders.

    Silver is built from the raw tables in `source`. Gold is built only from the stored silver
    tables, and fails before writing if they are missing.
    """
    require_settings(layer=layer, database=database, destination=destination)
    refresh = Refresh(spark, destination, catalog_database=database)
    if layer is Layer.SILVER:
        tables = ("bronze_networks", "bronze_stations")
        refresh.write_silver(
            *(read_as_stored(spark, source, table) for table in tables)
        )
    else:
        refresh.write_gold()
    return expired_folders(spark, destination)


def expired_folders(spark: SparkSession, destination: str) -> DataFrame:
    """List the superseded table versions and archive keys in a destination for cleanup.

    They are no longer referenced, but queries started before the replacement may still read them.
    """
    require_settings(destination=destination)
    folder = Folder(spark, destination)
    paths = [
        folder.path(name)
        for prefix in ("", "*/")
        for name in folder.glob(f"{prefix}{REPLACED}/*")
    ]
    for commits_dir in folder.glob(f"*/{COMMITS_DIR}"):
        paths += list_expired_paths(
            Folder(spark, folder.path(commits_dir.partition("/")[0]))
        )
    return spark.createDataFrame([(path,) for path in paths], "path string")
