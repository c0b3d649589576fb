"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

Each write goes to a new folder and is committed by a small manifest file listing the partition
folders (`pieces`) that make up the table at that version:

    <table>/commit=0000000002-<time>-delta/is_removed=false/day=2031-05-01/part-....parquet
    <table>/_commits/0000000/0000000002-<time>-delta

Nothing is overwritten or deleted, so commits are also atomic on object stores. A `snapshot` holds
whole partitions. A `delta` holds only the rows that an update added and removed. Each table
supports a single writer at a time.
"""

import json
import math
import time
from collections import Counter
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beaconlake.operators.joins import skew_aware_join
from beaconlake.operators.sieve import Sieve
from beaconlake.sources.filesystem import Folder
from beaconlake.sources.layouts import NULL_PARTITION_VALUE, TableLayout
from beaconlake.sources.scratch import resolve_output_folder

SNAPSHOT, DELTA = "snapshot", "delta"
IS_REMOVED = "is_removed"
COMMITS_DIR = "_commits"
# Partitions with more folders than this are compacted, up to this fraction of the table per update.
MAX_PIECES = 48
COMPACTION_RATIO = 1 / 8

_VERSION_DIGITS = 10
# Manifests are sharded into a folder per 1,000 versions, so finding the latest one stays fast.
_VERSION_PREFIX_DIGITS = 7


class Snapshot(NamedTuple):
    version: int
    schema: str
    pieces: list[str]


class Table:
    """A versioned table in a destination folder. It is empty, at version 0, until first written.

    Column names come from the layout, and column types from the data written.
    """

    def __init__(self, spark: SparkSession, destination: str, layout: TableLayout):
        self.spark = spark
        self.layout = layout
        self.columns = StructType.fromDDL(layout.schema).fieldNames()
        self.folder = Folder(spark, f"{destination}/{layout.name}")

    @property
    def version(self) -> int:
        return self.state().version

    def state(self) -> Snapshot:
        return read_latest_snapshot(self.folder) or Snapshot(0, self.layout.schema, [])

    def read(self) -> DataFrame:
        return self._rows(self.state())

    def from_day(self, first: date) -> DataFrame:
        """Read a date-partitioned table from `first` onward, including the null partition."""
        snapshot = self.state()
        day_by_folder = {
            folder: folder.rpartition("=")[2] for folder in snapshot.pieces
        }
        folders = [
            folder
            for folder, day in day_by_folder.items()
            if day == NULL_PARTITION_VALUE or day >= str(first)
        ]
        return self._rows(snapshot._replace(pieces=folders))

    def near(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the current rows matching `keys`, pruned by partition and range."""
        snapshot = self.state()
        folders, predicate = self.layout.locate(keys, snapshot.pieces)
        return self._rows(snapshot._replace(pieces=folders), predicate)

    def around(self, keys: DataFrame) -> DataFrame:
        """Return all current rows for `keys` and for a few false-positive keys, without a join.

        Tables partitioned the same way on those columns yield the same false positives.
        """
        return Sieve.of(keys).stored().caught(self.near(keys))

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the current rows that match the distinct `keys` on all their columns (null-safe).

        Only files that may contain those keys are read.
        """
        return skew_aware_join(
            self.near(keys), keys, keys.columns, "left_semi", match_nulls=True
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return the rows changed by updates after `version`, with `is_removed` marking deletes."""
        delta_folders = [
            f"commit={name}"
            for shard in self.folder.names(COMMITS_DIR)
            if shard >= _format_version(version)[:_VERSION_PREFIX_DIGITS]
            for name in self.folder.names(f"{COMMITS_DIR}/{shard}")
            if name.endswith(DELTA) and _parse_version(name) > version
        ]
        return self._scan(self.state().schema, delta_folders).select(
            *self.columns, IS_REMOVED
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with `rows` and read it back."""
        self._commit(mark_as_added(rows), SNAPSHOT, self.version + 1, kept=[])
        return self.read()

    def append(self, rows: DataFrame) -> None:
        self.update(mark_as_added(rows))

    def update(self, changes: DataFrame, version: int | None = None) -> None:
        """Apply `changes`, deleting the rows marked `is_removed` and inserting the rest.

        `version` may skip ahead, to record which version of another table this one reflects.
        """
        snapshot = self._compact(self.state())
        self._commit(
            changes, DELTA, version or snapshot.version + 1, kept=snapshot.pieces
        )

    def _compact(self, snapshot: Snapshot) -> Snapshot:
        """Compact the most fragmented partitions into a single folder each."""
        folder_counts = Counter(map(_parse_partition, snapshot.pieces))
        most_fragmented = folder_counts.most_common(
            math.ceil(len(folder_counts) * COMPACTION_RATIO)
        )
        to_compact = {
            partition for partition, count in most_fragmented if count > MAX_PIECES
        }
        if not to_compact:
            return snapshot
        retained_folders = [
            folder
            for folder in snapshot.pieces
            if _parse_partition(folder) not in to_compact
        ]
        df = self._rows(
            snapshot._replace(
                pieces=sorted(set(snapshot.pieces) - set(retained_folders))
            )
        )
        return self._commit(
            mark_as_added(df), SNAPSHOT, snapshot.version, retained_folders
        )

    def _commit(
        self, rows: DataFrame, kind: str, version: int, kept: list[str]
    ) -> Snapshot:
        name = f"{_format_version(version)}-{time.time_ns()}-{kind}"
        output_df = rows.select(*self.columns, IS_REMOVED)
        self.layout.write(
            output_df, self.folder.path(f"commit={name}"), above=[IS_REMOVED]
        )
        new_folders = self.folder.glob(
            f"commit={name}" + "/*=*" * (1 + len(self.layout.levels))
        )
        snapshot = Snapshot(
            version,
            output_df.drop(IS_REMOVED).schema.toNullable().toDDL(),
            kept + new_folders,
        )
        self.folder.put(
            f"{COMMITS_DIR}/{name[:_VERSION_PREFIX_DIGITS]}/{name}",
            json.dumps(snapshot._asdict()),
        )
        return snapshot

    def _rows(self, snapshot: Snapshot, predicate: Column | None = None) -> DataFrame:
        """Read rows not deleted by a later version, anti-joining only possible tombstone matches."""
        predicate = F.lit(True) if predicate is None else predicate
        data_folders, tombstone_folders = (
            [folder for folder in snapshot.pieces if f"/{IS_REMOVED}={flag}" in folder]
            for flag in ("false", "true")
        )
        df = self._scan(snapshot.schema, data_folders).filter(predicate)
        if tombstone_folders:
            key = F.struct(*self.layout.key)
            version = F.substring("commit", 1, _VERSION_DIGITS)
            tombstones = self._scan(snapshot.schema, tombstone_folders).filter(
                predicate
            )
            tombstone_filter = Sieve.of(tombstones.select(*self.layout.key))
            tombstones = tombstones.select(key.alias("_key"), version.alias("_by"))
            is_deleted = [key == F.col("_key"), version < F.col("_by")]
            live_df = tombstone_filter.caught(df).join(
                tombstones, is_deleted, "left_anti"
            )
            df = tombstone_filter.passed(df).union(live_df)
        return df.select(self.columns)

    def _scan(self, schema: str, folders: list[str]) -> DataFrame:
        fields = [
            schema,
            "commit string",
            f"{IS_REMOVED} boolean",
            *self.layout.level_fields,
        ]
        return self.folder.read_parquet(folders, fields)


def publish(rows: DataFrame, destination: str | None, layout: TableLayout) -> DataFrame:
    """Replace a table in full and read it back. Uses scratch storage if `destination` is None."""
    spark = rows.sparkSession
    return Table(spark, resolve_output_folder(spark, destination), layout).replace(rows)


def read_latest_snapshot(table_dir: Folder) -> Snapshot | None:
    """Return the table's latest committed snapshot, or None if it has never been written."""
    for shard in reversed(table_dir.names(COMMITS_DIR)):
        if manifests := table_dir.names(f"{COMMITS_DIR}/{shard}"):
            return Snapshot(
                **json.loads(table_dir.get(f"{COMMITS_DIR}/{shard}/{manifests[-1]}"))
            )
    return None


def list_expired_paths(table_dir: Folder) -> list[str]:
    """List unreferenced folders from older versions and aborted writes, for retention cleanup."""
    snapshot = read_latest_snapshot(table_dir)
    if snapshot is None:
        return []
    live_folders = set(snapshot.pieces)
    depth_by_commit = {
        folder.partition("/")[0]: folder.count("/") for folder in live_folders
    }
    return [
        table_dir.path(folder)
        for commit in table_dir.glob("commit=*")
        if _parse_version(commit.removeprefix("commit=")) < snapshot.version
        for folder in table_dir.glob(commit + "/*=*" * depth_by_commit.get(commit, 0))
        if folder not in live_folders
    ]


def mark_as_added(rows: DataFrame) -> DataFrame:
    return rows.withColumn(IS_REMOVED, F.lit(False))


def _format_version(version: int) -> str:
    return str(version).zfill(_VERSION_DIGITS)


def _parse_version(name: str) -> int:
    return int(name[:_VERSION_DIGITS])


def _parse_partition(piece: str) -> tuple[str, ...]:
    return tuple(piece.split("/")[2:])
