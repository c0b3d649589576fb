"""Exact order statistics computed from value counts, without collecting a group's rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.operators.joins import skew_aware_join


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Compute `frequency`, cumulative `at_or_below` and the key's `total` per key and value.

    One task processes all of a key's distinct values, so `value_col` must have low cardinality.
    `weight_col` holds the number of observations that each row represents.
    """
    by_key = Window.partitionBy(*keys)
    frequency = F.sum(weight_col) if weight_col else F.count("*")
    counts = df.groupBy(*keys, value_col).agg(frequency.alias("frequency"))
    return counts.withColumns(
        {
            "at_or_below": F.sum("frequency").over(by_key.orderBy(value_col)),
            "total": F.sum("frequency").over(by_key),
        }
    )


def rank_at_percentile(percent: int) -> Column:
    """Return a percentile's nearest rank in a histogram: ceil(`total` * `percent` / 100)."""
    return F.call_function("div", F.col("total") * percent + 99, F.lit(100))


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate a histogram to the value at the given 1-based rank."""
    return F.min(F.when(F.col("at_or_below") >= rank, F.col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate a histogram to its median, averaging the two middle values for an even count."""
    lower_rank = F.expr("(total + 1) div 2")
    upper_rank = F.expr("total div 2 + 1")
    return (
        value_at_rank(value_col, lower_rank) + value_at_rank(value_col, upper_rank)
    ) / 2


def high_cardinality_percentile(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percent: int,
    band_width: int,
) -> DataFrame:
    """Compute the exact nearest-rank `percentile` per key.

    `counts` holds the `frequency` of integers with too many distinct values for one histogram. The
    first pass counts buckets of width `band_width`, and the second searches only the bucket that
    contains the target rank.
    """
    bucket = F.call_function("div", F.col(value_col), F.lit(band_width))
    bucketed = counts.select(*keys, value_col, "frequency", bucket.alias("_band"))
    rank_in_bucket = rank_at_percentile(percent) - (
        F.col("at_or_below") - F.col("frequency")
    )
    target_buckets = (
        histogram(bucketed, keys, "_band", "frequency")
        .filter(rank_in_bucket.between(1, F.col("frequency")))
        .select(*keys, "_band", rank_in_bucket.alias("_rank"))
    )
    candidates = skew_aware_join(
        bucketed, target_buckets, [*keys, "_band"], match_nulls=True
    )
    return (
        histogram(candidates, [*keys, "_rank"], value_col, "frequency")
        .groupBy(*keys)
        .agg(value_at_rank(value_col, F.col("_rank")).alias("percentile"))
    )
