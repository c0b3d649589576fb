import json
from contextlib import ExitStack
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from beaconlake.settings import MissingSettingsError
from beaconlake.sources import tables, upkeep
from beaconlake.sources.layouts import TableLayout, by_bucket, by_day
from beaconlake.sources.scratch import materialize, get_shared_folder
from beaconlake.sources.tables import Table, list_expired_paths
from beaconlake.sources.tuning import TASK_BYTES, TASK_SIZE_CONFIG_KEYS, small_tasks
from tests.comparison import collect_rows
from tests.faults import InjectedFailure, crashing_before_commit, inject_task_failure
from tests.rows import at, make_df

SCHEMA = "name string, time timestamp_ntz, level int"
MONDAY = at("08:00", day=3)
TUESDAY = at("08:00", day=4)


@pytest.fixture
def table(spark, destination):
    return Table(
        spark,
        destination,
        TableLayout("levels", SCHEMA, [by_day("time")], ["name", "time"]),
    )


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


def upsert_max_level(table, updates_df):
    upkeep.merge(table, updates_df, {"level": F.max("level")})


def test_new_table_is_empty_with_declared_schema(table):
    assert (table.version, table.read().columns, table.read().count()) == (
        0,
        table.columns,
        0,
    )


def test_replace_with_empty_df_truncates_table(table, rows):
    table.replace(rows(("a", MONDAY, 1)))
    assert table.replace(rows()).count() == 0


def test_failed_writes_leave_previous_version_readable(table, rows):
    table.replace(rows(("a", MONDAY, 1)))
    with pytest.raises(Exception, match="staged task failure"):
        table.replace(inject_task_failure(rows(("b", MONDAY, 2)).repartition(2)))
    with crashing_before_commit("levels"), pytest.raises(InjectedFailure):
        table.replace(rows(("c", MONDAY, 3)))
    assert collect_rows(table.read()) == [("a", MONDAY, 1)]


def test_replace_preserves_snapshot_isolation_for_readers(table, rows):
    snapshot_df = table.replace(rows(("a", MONDAY, 1)))
    table.replace(rows(("b", MONDAY, 2)))
    assert collect_rows(snapshot_df) == [("a", MONDAY, 1)]


def test_merge_writes_only_changed_rows_and_matches_null_keys(table, rows):
    upsert_max_level(table, rows(("a", MONDAY, 5), (None, None, 1)))
    upsert_max_level(table, rows(("a", MONDAY, 4), (None, None, 2), ("b", TUESDAY, 3)))
    assert collect_rows(table.changes_since(1), "name", "level", "is_removed") == [
        (None, 1, True),
        (None, 2, False),
        ("b", 3, False),
    ]
    assert collect_rows(table.read(), "name", "level") == [
        (None, 2),
        ("a", 5),
        ("b", 3),
    ]


def test_write_skips_sort_when_rebalancing_is_disabled(spark, destination, rows):
    table = Table(
        spark,
        destination,
        TableLayout("levels", SCHEMA, [by_day("time")], rebalanced=False),
    )
    input_rows = [("a", at(f"{9 - n:02d}:00", day=3 + n % 2), n) for n in range(6)]
    table.update(
        rows(*input_rows).coalesce(1).withColumn("is_removed", F.col("level") < 0)
    )
    rows_by_file = [
        spark.read.parquet(file).collect() for file in sorted(table.read().inputFiles())
    ]
    assert [[row.level for row in file_rows] for file_rows in rows_by_file] == [
        [0, 2, 4],
        [1, 3, 5],
    ]


def test_overlapping_small_tasks_contexts_keep_smaller_sizes_and_restore_config(spark):
    session, (file_key, shuffle_key) = spark.newSession(), TASK_SIZE_CONFIG_KEYS
    session.conf.set(shuffle_key, "1k")
    original_conf = session.conf.getAll
    with ExitStack() as outer_stack:
        outer_stack.enter_context(small_tasks(session))
        with small_tasks(session):
            outer_stack.close()
            assert [int(session.conf.get(key)) for key in (file_key, shuffle_key)] == [
                TASK_BYTES,
                1024,
            ]
    assert session.conf.getAll == original_conf


def test_deleted_row_can_be_reinserted(table, rows):
    df = rows(("a", MONDAY, 1))
    for old_df, new_df in ((rows(), df), (df, rows()), (rows(), df)):
        upkeep.swap(table, old_df, new_df)
        assert collect_rows(table.read()) == collect_rows(new_df)


def test_lookup_prunes_partitions(table, rows):
    table.replace(rows(("a", MONDAY, 1), ("b", TUESDAY, 2), ("c", None, 3)))
    for file in Path(table.folder.root).glob("*/*/day=2025-03-04/*.parquet"):
        file.write_text("made unreadable for this test")
    keys = rows(("x", MONDAY, 0), ("x", None, 0)).select("time")
    assert collect_rows(table.matching(keys), "name") == [("a",), ("c",)]


def test_lookup_in_bucketed_table_reads_one_bucket(spark, destination, rows):
    table = Table(
        spark, destination, TableLayout("levels", SCHEMA, [by_bucket("name")], ["name"])
    )
    table.replace(rows(*((str(n), MONDAY, n) for n in range(100))))
    matched_df = table.matching(rows(("7", None, 0)).select("name"))
    assert collect_rows(matched_df, "level") == [(7,)]
    assert len({file.rpartition("/")[0] for file in matched_df.inputFiles()}) == 1


def test_delta_compaction_preserves_rows_and_retains_expired_files(
    table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PIECES", 4)
    for level in range(4):
        upsert_max_level(table, rows(("a", MONDAY, level), (str(level), MONDAY, 0)))
    assert collect_rows(table.read(), "name", "level") == [
        *((str(n), 0) for n in range(4)),
        ("a", 3),
    ]
    expired = list_expired_paths(table.folder)
    assert len(expired) == 3 and all(Path(path).exists() for path in expired)
    assert not any(
        path in file for path in expired for file in table.read().inputFiles()
    )


def test_each_update_compacts_bounded_fraction_of_partitions(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PIECES", 2)
    days = [at("08:00", day) for day in range(1, 9)]
    for level in range(5):
        upsert_max_level(table, rows(*(("a", day, level) for day in days)))
        assert collect_rows(table.read()) == [("a", day, level) for day in days]
    snapshots = list(Path(table.folder.root).glob("*-snapshot"))
    assert [len(list(snapshot.glob("*/day=*"))) for snapshot in snapshots] == [1, 1, 1]
    expired = list_expired_paths(table.folder)
    assert expired
    assert not any(
        path in file for path in expired for file in table.read().inputFiles()
    )


def test_compaction_preserves_row_moved_from_another_partition(
    spark, destination, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PIECES", 2)
    table = Table(
        spark, destination, TableLayout("levels", SCHEMA, [by_day("time")], ["name"])
    )
    aggregations = {"time": F.max("time"), "level": F.max("level")}
    for row in (
        ("a", MONDAY),
        ("b", TUESDAY),
        ("c", TUESDAY),
        ("a", TUESDAY),
        ("d", TUESDAY),
    ):
        upkeep.merge(table, rows((*row, 0)), aggregations)
    assert list(Path(table.folder.root).glob("*-snapshot/*/day=2025-03-04"))
    assert collect_rows(table.read(), "name", "time") == [
        (name, TUESDAY) for name in "abcd"
    ]


def test_versions_and_changes_resolve_across_commit_marker_directories(table, rows):
    for version in (999, 1000, 12_345):
        inserts_df = rows((str(version), MONDAY, 0)).withColumn(
            "is_removed", F.lit(False)
        )
        table.update(inserts_df, version)
    assert table.version == 12_345
    assert collect_rows(table.changes_since(999), "name") == [("1000",), ("12345",)]


def test_read_raises_when_committed_files_are_missing(table):
    manifest = {
        "version": 1,
        "schema": SCHEMA,
        "pieces": ["commit=gone/is_removed=false"],
    }
    table.folder.put("_commits/0000000/0000000001-0-delta", json.dumps(manifest))
    with pytest.raises(AnalysisException, match="commit=gone"):
        table.read()


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    files = materialize(rows(("a", MONDAY, 1))).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(MissingSettingsError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
