"""Skew-aware equi-joins that distribute hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.functions import ColumnOrName, all_not_null, unique_column_name
from beaconlake.sources.scratch import materialize

ROWS_PER_TILE = 512
ROWS_PER_TASK = 500_000


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Build an inner, left, semi or anti join that adaptive query execution (AQE) can always split.

    Spark splits a skewed join only if both sides come directly from their own shuffle and nothing
    downstream relies on the join's partitioning. A plain join to a side that was just aggregated by
    the same keys does not qualify. Null-safe equality shuffles on derived expressions, so it does.
    There is no broadcast hint: Spark broadcasts `right` only if it is small enough.
    """
    if not match_nulls:
        right = right.filter(all_not_null(*keys))
        if how in ("inner", "left_semi"):
            left = left.filter(all_not_null(*keys))
    key_aliases = {key: unique_column_name(left, f"_right_{key}") for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Add group-level aggregates to each row. They are null for rows with a null key.

    A window function would shuffle a whole group to one task, so aggregate map-side and join back.
    """
    return skew_aware_join(df, df.groupBy(*keys).agg(*aggs), keys, "left")


def filter_by_min_group_size(
    min_size: int, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is non-null and occurs at least `min_size` times."""
    groups = df.groupBy(*keys).count().filter(F.col("count") >= min_size)
    return skew_aware_join(df, groups, keys, "left_semi")


def repartition_fixed(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Repartition by key into a fixed number of partitions before a step with high fan-out.

    AQE sizes partitions by their input, and would coalesce a small input into a single task.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def repartition_bounded(
    df: DataFrame, keys: Sequence[str], fan_out: int = 1
) -> DataFrame:
    """Repartition by key, targeting at most about `ROWS_PER_TASK` rows per partition.

    AQE sizes partitions by compressed bytes, which can leave a task with many millions of narrow
    rows in a hash table. `fan_out` is the next step's number of output rows per input row. This
    triggers a count, so `df` should be cheap to compute or materialized.
    """
    num_partitions = df.count() * fan_out // ROWS_PER_TASK + 1
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def repartition_by_range_bounded(
    df: DataFrame, keys: Sequence[ColumnOrName], estimated_rows: int
) -> DataFrame:
    """Range-partition by key, targeting about `ROWS_PER_TASK` rows per partition.

    If that would leave cores idle, AQE chooses the number of partitions instead.
    """
    num_partitions = estimated_rows // ROWS_PER_TASK + 1
    if num_partitions < df.sparkSession.sparkContext.defaultParallelism:
        return df.repartitionByRange(*keys)
    return df.repartitionByRange(num_partitions, *keys)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile: int = ROWS_PER_TILE
) -> DataFrame:
    """Build a many-to-many inner join, salting hot keys into tiles of about `tile` rows per side.

    AQE detects skew by input size and misses keys with a modest input but a very large output.
    Both inputs are read twice, so they should be cheap to compute or materialized.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    # Materialize the few hot keys so Spark knows their size and broadcasts them to both sides,
    # avoiding a shuffle for the lookup.
    hot_keys = materialize(
        tagged_keys.groupBy(*keys)
        .agg(
            F.ceil(F.count_if("_is_left") / tile).alias("_height"),
            F.ceil(F.count_if(~F.col("_is_left")) / tile).alias("_width"),
        )
        .filter(F.col("_height") * F.col("_width") > 1)
    )
    salt_cols = ["_height_at", "_width_at"]

    def add_salt(df: DataFrame, split_dim: str, replicate_dim: str) -> DataFrame:
        num_buckets = {
            name: F.coalesce(name, F.lit(1)) for name in (split_dim, replicate_dim)
        }
        salted = skew_aware_join(df, hot_keys, keys, "left").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), num_buckets[split_dim]).alias(
                f"{split_dim}_at"
            ),
            F.explode(F.sequence(F.lit(0), num_buckets[replicate_dim] - 1)).alias(
                f"{replicate_dim}_at"
            ),
        )
        # Spark's size estimate misses the replicated rows, so prevent a broadcast join.
        return repartition_fixed(salted, [*keys, *salt_cols]).hint("merge")

    salted_left = add_salt(left, "_height", "_width")
    salted_right = add_salt(right, "_width", "_height")
    return salted_left.join(salted_right, [*keys, *salt_cols]).drop(*salt_cols)
