"""Skew-resistant operators over ordered rows: row numbers, lag, gaps and as-of joins.

A window partitioned by key alone sorts a hot key in one task. These operators split each key's rows
into consecutive buckets, sort each bucket separately, and combine only one summary row per bucket.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from beaconlake.functions import ColumnOrName, as_column, all_not_null
from beaconlake.functions.clock import time_bucket_index
from beaconlake.operators.joins import skew_aware_join

TIME_BUCKET_SECONDS = 10
ID_BUCKET_BITS = 24
ID_BUCKET_PREFIX_LENGTH = 4


def time_bucket(time_col: ColumnOrName) -> Column:
    """Bucket by time: at most ten million distinct timestamps per bucket, 8,640 buckets a day."""
    return time_bucket_index(time_col, TIME_BUCKET_SECONDS)


def id_bucket(df: DataFrame, id_col: str) -> Column:
    """Bucket string ids by prefix and numeric ids into ranges of about 17 million values."""
    if isinstance(df.schema[id_col].dataType, StringType):
        return F.substring(id_col, 1, ID_BUCKET_PREFIX_LENGTH)
    return F.shiftright(id_col, ID_BUCKET_BITS)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], bucket: Column
) -> DataFrame:
    """Add `position`, a 1-based row number per key. `bucket` must not decrease along `order`."""
    counts_df = _aggregate_preceding_rows(df, keys, order, bucket, F.lit(1), F.sum)
    position = F.zeroifnull("_in_slice") + F.zeroifnull("_before_slice") + 1
    return counts_df.select(*df.columns, position.alias("position"))


def with_row_number_by_time(
    df: DataFrame, keys: Sequence[str], time_col: str, id_col: str
) -> DataFrame:
    """Add `position`, a 1-based row number per key, ordered by time and then by id.

    A stuck clock can give any number of rows the same timestamp, so rows are also bucketed by id.
    """
    id_bucket_col = id_bucket(df, id_col).alias("_ids")
    bucketed_df = df.withColumn("_bundle", F.struct(*keys, time_col, id_bucket_col))
    sizes_df = (
        bucketed_df.groupBy("_bundle").count().select("_bundle.*", "_bundle", "count")
    )
    counts_df = _aggregate_preceding_rows(
        sizes_df, keys, [time_col, "_ids"], time_bucket(time_col), F.col("count"), F.sum
    )
    offset = F.zeroifnull("_in_slice") + F.zeroifnull("_before_slice")
    joined_df = bucketed_df.join(
        counts_df.select("_bundle", offset.alias("_before")), "_bundle"
    )
    row_number = F.row_number().over(Window.partitionBy("_bundle").orderBy(id_col))
    return joined_df.select(
        *df.columns, (F.col("_before") + row_number).alias("position")
    )


def with_previous_time(
    df: DataFrame, keys: Sequence[str], time_col: str, id_col: str
) -> DataFrame:
    """Add `previous_time`, the timestamp of the key's preceding row, or null for its first row.

    Ties are broken by the unique `id_col`, using an aggregation rather than a sort.
    """
    timestamps_df = df.groupBy(*keys, time_col).agg(F.min(id_col).alias("_first"))
    lagged_df = _aggregate_preceding_rows(
        timestamps_df, keys, [time_col], time_bucket(time_col), F.col(time_col), F.max
    )
    tied_time = F.when(F.col(id_col) != F.col("_first"), F.col(time_col))
    previous_time = F.coalesce(tied_time, "_in_slice", "_before_slice").alias(
        "previous_time"
    )
    return skew_aware_join(df, lagged_df, [*keys, time_col], match_nulls=True).select(
        *df.columns, previous_time
    )


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: ColumnOrName,
    fields: Sequence[str],
    *,
    forward: bool = False,
) -> DataFrame:
    """Add the struct `match` to each row: the key's latest event at or before `time_col`.

    `fields` are the event columns to return. The first is the event time; the rest break ties by
    greatest value. With `forward`, match the earliest event at or after `time_col` and break ties
    by least value. `match` is null if no event qualifies. Cost is linear in rows plus events.
    """
    agg_func, sort_func, sign = (F.min, F.desc, -1) if forward else (F.max, F.asc, 1)
    left_df = df.withColumn("_at", as_column(time_col))
    right_df = events_df.select(
        *keys, F.col(fields[0]).alias("_at"), F.struct(*fields).alias("_event")
    )
    timeline_df = (
        right_df.unionByName(left_df.select(*keys, "_at"), allowMissingColumns=True)
        .filter(all_not_null(*keys, "_at"))
        .groupBy(*keys, "_at", F.isnull("_event").alias("_is_probe"))
        .agg(agg_func("_event").alias("_event"))
    )
    order = [sort_func("_at"), "_is_probe"]
    matches_df = (
        _aggregate_preceding_rows(
            timeline_df,
            keys,
            order,
            time_bucket("_at") * sign,
            F.col("_event"),
            agg_func,
        )
        .filter("_is_probe")
        .select(*keys, "_at", F.coalesce("_in_slice", "_before_slice").alias("match"))
        .filter(all_not_null("match"))
    )
    return skew_aware_join(left_df, matches_df, [*keys, "_at"], "left").drop("_at")


def summarize_gaps(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket: Column
) -> DataFrame:
    """Compute `count`, `first`, `last` and `longest_gap` over each key's distinct numbers or times.

    `longest_gap` is the largest difference between consecutive values, or null for a single value.
    `bucket` must not decrease along `value_col`.
    """
    distinct_df = df.select(*keys, value_col, bucket.alias("_slice")).distinct()
    gap = F.col(value_col) - F.lag(value_col).over(
        Window.partitionBy(*keys, "_slice").orderBy(value_col)
    )
    bucket_stats_df = (
        distinct_df.withColumn("_step", gap)
        .groupBy(*keys, "_slice")
        .agg(
            F.count("*").alias("count"),
            F.min(value_col).alias("first"),
            F.max(value_col).alias("last"),
            F.max("_step").alias("_step"),
        )
    )
    boundary_gap = F.col("first") - F.lag("last").over(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    return (
        bucket_stats_df.withColumn("_step", F.greatest("_step", boundary_gap))
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("count"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("_step").alias("longest_gap"),
        )
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    bucket: Column,
    value: Column,
    agg_func: Callable[[ColumnOrName], Column],
) -> DataFrame:
    """Aggregate `value` over the preceding rows of each key.

    Adds `_in_slice` for rows in the same bucket and `_before_slice` for rows in earlier buckets.
    """
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    # A struct join key is null-safe and lets the join reuse the window's partitioning.
    bucketed_df = df.withColumns({"_key": F.struct(*keys), "_slice": bucket})
    key_window = preceding_frame.partitionBy("_key").orderBy("_slice")
    prior_buckets_df = (
        bucketed_df.groupBy("_key", "_slice")
        .agg(agg_func(value).alias("_total"))
        .select(
            "_key", "_slice", agg_func("_total").over(key_window).alias("_before_slice")
        )
    )
    bucket_window = preceding_frame.partitionBy("_key", "_slice").orderBy(*order)
    in_bucket_df = bucketed_df.withColumn(
        "_in_slice", agg_func(value).over(bucket_window)
    )
    return in_bucket_df.join(prior_buckets_df, ["_key", "_slice"], "left")
