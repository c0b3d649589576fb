"""Helpers for combining counts from multiple DataFrames."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum every non-key column per key across `dfs`. Empty sums are 0, and null keys match.

    This replaces several outer joins with a single shuffle that uses map-side aggregation.
    """
    combined_df = union_by_name(*dfs)
    sums = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in combined_df.columns
        if name not in keys
    )
    return combined_df.groupBy(*keys).agg(*sums)
