"""Table partition layouts and key-based partition pruning."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.operators.ranges import build_range_filter
from beaconlake.sources.filesystem import write_parquet
from beaconlake.sources.tuning import small_tasks, unsorted_writes

# Salting lets this many tasks share each partition, so writes to few partitions stay parallel.
WRITE_SALTS = 8
IDS_PER_BLOCK = 2**24
ID_BLOCKS = 2**16
BUCKETS = 16
# The folder name Spark uses for a null partition value.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class Partition(NamedTuple):
    """A partition column derived from one source column. Must be low-cardinality at any scale."""

    name: str
    data_type: str
    source: str
    compute: Callable[[str], Column]

    def value(self) -> Column:
        return self.compute(self.source)

    def folder(self) -> Column:
        value_str = F.coalesce(self.value().cast("string"), F.lit(NULL_PARTITION_VALUE))
        return F.concat(F.lit(f"{self.name}="), value_str)


def by_day(time_column: str, name: str = "day") -> Partition:
    return Partition(name, "date", time_column, F.to_date)


def by_id_block(id_column: str) -> Partition:
    """Partition by id range so a batch touches few partitions. Non-numeric ids are hashed."""

    def compute_block(column: str) -> Column:
        block_index = F.call_function(
            "div", F.col(column).try_cast("bigint"), F.lit(IDS_PER_BLOCK)
        )
        partition_value = F.coalesce(
            F.pmod(block_index, ID_BLOCKS).cast("int"), _bucket(column)
        )
        return F.when(F.isnotnull(column), partition_value)

    return Partition("id_block", "int", id_column, compute_block)


def by_bucket(column: str) -> Partition:
    """Partition by hash bucket, for keys that are not time-ordered."""
    return Partition("bucket", "int", column, _bucket)


def _bucket(column: str) -> Column:
    return F.pmod(F.xxhash64(column), BUCKETS).cast("int")


@dataclass(frozen=True)
class TableLayout:
    """A table's name, declared schema and partitioning. Only updated tables need a unique `key`.

    If `rebalanced` is false, each task writes its rows directly, creating a file in every partition
    it touches. This avoids a shuffle and suits large batches that span few partitions.
    """

    name: str
    schema: str
    partitions: Sequence[Partition] = ()
    key: Sequence[str] = ()
    rebalanced: bool = True

    @property
    def levels(self) -> list[str]:
        return [part.name for part in self.partitions]

    @property
    def level_fields(self) -> list[str]:
        return [f"{part.name} {part.data_type}" for part in self.partitions]

    def write(self, df: DataFrame, path: str, above: Sequence[str] = ()) -> None:
        """Write `df` partitioned by the `above` columns, then by the layout's partition columns.

        Rebalancing produces evenly sized files, each sorted to enable data skipping. Without it,
        rows are written in input order and tasks do not buffer them.
        """
        spark = df.sparkSession
        partition_columns = [*above, *self.levels]
        output_df = df.select(
            "*", *(part.value().alias(part.name) for part in self.partitions)
        )
        if self.partitions and self.rebalanced:
            salted_df = output_df.withColumn(
                "_salt", F.pmod(F.hash(*df.columns), WRITE_SALTS)
            )
            output_df = salted_df.hint("rebalance", *self.levels, "_salt").drop("_salt")
            source_columns = (part.source for part in self.partitions)
            write_parquet(
                output_df.sortWithinPartitions(*partition_columns, *source_columns),
                path,
                partition_columns,
            )
        else:
            with small_tasks(spark), unsorted_writes(spark):
                write_parquet(output_df, path, partition_columns)

    def locate(
        self, keys: DataFrame, folders: Sequence[str]
    ) -> tuple[list[str], Column]:
        """Return the folders that may contain `keys`, and a data-skipping filter for their files.

        Only the affected partitions and their min/max bounds are collected to the driver.
        """
        key_partitions = [
            part for part in self.partitions if part.source in keys.columns
        ]
        if not key_partitions or not folders:
            return list(folders), F.lit(True)
        grouped_keys = keys.groupBy(
            F.array(*(part.folder() for part in key_partitions)).alias("_place")
        )
        partition_stats = grouped_keys.agg(
            *(_build_bounds_filter(keys, part.source) for part in key_partitions)
        ).collect()

        predicate = F.lit(True)
        for part in key_partitions:
            bounds = [bound for row in partition_stats for bound in row[part.source]]
            non_null_bounds = [bound for bound in bounds if bound is not None]
            key_range = min(non_null_bounds, default=None), max(
                non_null_bounds, default=None
            )
            predicate &= build_range_filter(keys, part.source, key_range) | (
                F.isnull(part.source) & (None in bounds)
            )

        prefixes = tuple(f"{part.name}=" for part in key_partitions)
        affected_partitions = {tuple(row["_place"]) for row in partition_stats}

        def is_affected(folder: str) -> bool:
            return (
                tuple(
                    segment
                    for segment in folder.split("/")
                    if segment.startswith(prefixes)
                )
                in affected_partitions
            )

        return list(filter(is_affected, folders)), predicate


def _build_bounds_filter(keys: DataFrame, column: str) -> Column:
    """Build a [min, max] aggregate, casting timestamps to strings to avoid time zone shifts."""
    bounds = F.array(F.min(column), F.max(column))
    is_timestamp = dict(keys.dtypes)[column] == "timestamp_ntz"
    return (bounds.cast("array<string>") if is_timestamp else bounds).alias(column)
