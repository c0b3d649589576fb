"""Top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.functions import ColumnOrName


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows per key with a 1-based `position`. Null keys form a group.

    Spark also applies the limit before the shuffle, so each input task emits at most `n` rows per
    key, even for skewed keys.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key according to `order`."""
    return top_n_per_key(df, keys, order, 1).drop("position")


def top_two_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    fields: Sequence[str],
) -> DataFrame:
    """Return the `fields` of each key's first two rows as the structs `best` and `second`."""
    rank_aggs = (
        F.max(F.when(F.col("position") == position, F.struct(*fields))).alias(name)
        for position, name in enumerate(("best", "second"), start=1)
    )
    return top_n_per_key(df, keys, order, 2).groupBy(*keys).agg(*rank_aggs)
