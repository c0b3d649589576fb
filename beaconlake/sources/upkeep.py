"""Incremental inserts, upserts and refreshes for stored tables.

Each function reads only the existing rows affected by a batch and writes only what changes.
All operations are idempotent, which makes restarts and redelivered batches safe.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.operators.joins import repartition_by_range_bounded, skew_aware_join
from beaconlake.operators.sieve import Sieve
from beaconlake.sources.append_only import AppendOnlyTable
from beaconlake.sources.scratch import materialize
from beaconlake.sources.tables import IS_REMOVED, Table, mark_as_added
from beaconlake.sources.tuning import small_tasks

Transform = Callable[[DataFrame], DataFrame]

# Below this many duplicate keys, aggregating them all is cheaper than an extra filtering pass.
DUPLICATE_THRESHOLD = 10_000


class DuplicateRule(NamedTuple):
    """A row is a duplicate if a stored row satisfying `is_settled` has the same `identity`."""

    identity: Sequence[str]
    is_settled: Column


def insert_missing(table: Table | AppendOnlyTable, df: DataFrame) -> None:
    """Append the rows whose key is not in the table yet. `df` must already be deduplicated."""
    table.append(
        skew_aware_join(
            df, table.near(df), table.layout.key, "left_anti", match_nulls=True
        )
    )


def insert_mostly_new(table: AppendOnlyTable, df: DataFrame) -> None:
    """Append the rows whose key is not in the table yet, dropping exact duplicates.

    Only rows whose key may be duplicated or already stored are shuffled. `df` is read repeatedly.
    """
    key = table.layout.key
    df = df.select(table.columns)
    existing_keys = table.near(df).select(*key)
    duplicate_filter = Sieve.of_repeats(df.select(*key).union(existing_keys))
    candidates = duplicate_filter.caught(df).distinct()
    missing_df = skew_aware_join(
        candidates,
        duplicate_filter.caught(existing_keys),
        key,
        "left_anti",
        match_nulls=True,
    )
    table.append(duplicate_filter.passed(df).union(missing_df))


def merge(table: Table, df: DataFrame, aggs: Mapping[str, Column]) -> None:
    """Upsert `df`, aggregating its rows with any existing row that has the same key.

    `aggs` maps each non-key column to its aggregate. The aggregates must be insensitive to
    duplicate rows, as `min`, `max` and `min_by` are.

    Existing rows are looked up by the full key. If Spark finds the batch's key set small enough,
    it selects those rows during the scan and never shuffles the rest.
    """
    key = table.layout.key
    df = df.select(table.columns)
    is_new_table = table.version == 0
    existing_df = (
        df.limit(0)
        if is_new_table
        else table.matching(materialize(df.select(*key).distinct()))
    )
    table.update(_compute_merge_changes(existing_df, df, key, aggs))


def merge_mostly_new(
    table: Table,
    df: DataFrame,
    aggs: Mapping[str, Column],
    duplicate_rule: DuplicateRule | None = None,
) -> None:
    """Upsert like `merge`, optimized for batches in which most keys are new and unique.

    Those rows are appended as is, without a shuffle, so `aggs` must leave a single row unchanged.
    `df` is read repeatedly. For rows matching `duplicate_rule`, only the identity is shuffled.
    """
    key = table.layout.key
    df = df.select(table.columns)
    existing_df = df.limit(0)
    if table.version:
        lookup_columns = [
            part.source for part in table.layout.partitions if part.source in key
        ] or key
        existing_df = table.around(materialize(df.select(*lookup_columns).distinct()))
    duplicate_filter = Sieve.of_repeats(df.union(existing_df).select(*key))
    old_df = duplicate_filter.caught(existing_df)
    new_df = duplicate_filter.caught(df)
    if (
        duplicate_rule
        and table.version
        and duplicate_filter.size() >= DUPLICATE_THRESHOLD
    ):
        unmatched_filter = Sieve.of_unmatched(
            new_df,
            old_df.filter(duplicate_rule.is_settled),
            key,
            duplicate_rule.identity,
        )
        old_df = unmatched_filter.caught(old_df)
        new_df = unmatched_filter.caught(new_df)
    changes = _compute_merge_changes(old_df, new_df, key, aggs)
    table.update(changes.unionByName(mark_as_added(duplicate_filter.passed(df))))


def _compute_merge_changes(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    aggs: Mapping[str, Column],
) -> DataFrame:
    """Return the deletes and inserts needed to merge `incoming_df` into `existing_df`."""
    merged_row = F.struct(*(agg.alias(name) for name, agg in aggs.items()))
    changed_df = (
        existing_df.withColumn("_old", F.struct(*aggs))
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*key)
        .agg(F.first("_old", ignorenulls=True).alias("_old"), merged_row.alias("_new"))
        .filter(~F.col("_old").eqNullSafe(F.col("_new")))
    )
    exploded_df = changed_df.select(
        *key, F.posexplode(F.array("_old", "_new")).alias("_side", "_row")
    )
    return exploded_df.filter(F.isnotnull("_row")).select(
        *key, "_row.*", (F.col("_side") == 0).alias(IS_REMOVED)
    )


def min_by_aggs(
    order_by: Sequence[Column | str], columns: Sequence[str]
) -> dict[str, Column]:
    """Build aggregates that take all `columns` from the first row by ascending `order_by`."""
    first_row = F.min_by(F.struct(*columns), F.struct(*order_by))
    return {name: first_row[name] for name in columns}


def swap(
    table: Table, before: DataFrame, after: DataFrame, version: int | None = None
) -> None:
    """Replace the existing rows `before` with the rows `after`, writing only the difference."""
    combined_df = before.select(*table.columns, F.lit(True).alias(IS_REMOVED)).union(
        after.select(*table.columns, F.lit(False))
    )
    row_counts = combined_df.groupBy(table.columns).agg(
        F.count("*").alias("_sides"), F.bool_or(IS_REMOVED).alias(IS_REMOVED)
    )
    table.update(
        row_counts.filter(F.col("_sides") == 1) if table.version else combined_df,
        version,
    )


def swap_mostly_new(
    table: Table, before: DataFrame, after: DataFrame, version: int | None = None
) -> None:
    """Replace rows like `swap`, for tables that are not rebalanced. New keys skip the shuffle.

    The remaining rows are range-partitioned for comparison, so each task writes to few partitions.
    """
    before_count = before.count() if table.version else 0
    if not before_count:
        table.update(mark_as_added(after), version)
        return
    with small_tasks(table.spark):
        key, after = table.layout.key, materialize(after.select(table.columns))
    existing_key_filter = Sieve.of(before.select(*key)).stored()
    partition_exprs = {
        f"_{part.name}": part.value() for part in table.layout.partitions
    }
    combined_df = before.withColumn(IS_REMOVED, F.lit(True)).unionByName(
        mark_as_added(existing_key_filter.caught(after))
    )
    changes = (
        repartition_by_range_bounded(
            combined_df.withColumns(partition_exprs),
            [*partition_exprs, *key],
            2 * before_count,
        )
        .groupBy(*partition_exprs, *table.columns)
        .agg(F.count("*").alias("_sides"), F.bool_or(IS_REMOVED).alias(IS_REMOVED))
        .filter(F.col("_sides") == 1)
        .select(*table.columns, IS_REMOVED)
    )
    table.update(
        changes.union(mark_as_added(existing_key_filter.passed(after))), version
    )


def refresh_incrementally(
    source: Table,
    target: Table,
    groups: Transform,
    derive: Transform,
    find_existing: Callable[[Table, DataFrame], DataFrame] = Table.matching,
) -> None:
    """Bring `target` up to the version of `source` by recomputing the groups that changed.

    `groups` maps changed source rows to the target groups they affect, and `derive` maps those
    groups to their new target rows. The target's version acts as a checkpoint, so changes left
    unprocessed by an interrupted run are picked up by the next. `find_existing` returns the
    target rows that the derived ones replace.
    """
    source_version = source.version
    if target.version < source_version:
        changed_groups = materialize(
            groups(source.changes_since(target.version)).distinct()
        )
        swap_fn = swap if target.layout.rebalanced else swap_mostly_new
        swap_fn(
            target,
            find_existing(target, changed_groups),
            derive(changed_groups),
            source_version,
        )
