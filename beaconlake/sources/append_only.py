"""Append-only tables stored as plain partitioned Parquet, for any batch or streaming reader."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beaconlake.sources.filesystem import Folder
from beaconlake.sources.layouts import TableLayout


class AppendOnlyTable:
    """A Parquet table whose appends are atomic per file, not per batch.

    After an interrupted write, `insert_missing` appends only the missing rows.
    """

    def __init__(self, spark: SparkSession, destination: str, layout: TableLayout):
        self.layout = layout
        self.columns = StructType.fromDDL(layout.schema).fieldNames()
        self.folder = Folder(spark, f"{destination}/{layout.name}")
        self._partitions = "/".join(
            f"{partition_col}=*" for partition_col in layout.levels
        )

    def read(self, *, with_partitions: bool = False) -> DataFrame:
        df = self._scan(self.folder.glob(self._partitions))
        return df if with_partitions else df.select(self.columns)

    def near(self, keys: DataFrame) -> DataFrame:
        """Read all rows that match `keys` using partition pruning; other rows may be included."""
        partition_dirs, predicate = self.layout.locate(
            keys, self.folder.glob(self._partitions)
        )
        return self._scan(partition_dirs).filter(predicate).select(self.columns)

    def append(self, df: DataFrame) -> None:
        with self.folder.staging() as staging_dir:
            output_dir = f"{staging_dir}/rows/"
            self.layout.write(df.select(self.columns), self.folder.path(output_dir))
            for file in self.folder.glob(f"{output_dir}{self._partitions}/*.parquet"):
                self.folder.move(file, file.removeprefix(output_dir))

    def _scan(self, partition_dirs: list[str]) -> DataFrame:
        return self.folder.read_parquet(
            partition_dirs, [self.layout.schema, *self.layout.level_fields]
        )
