"""Detect large cliques of near-duplicate vectors without pairwise comparison.

Vectors within half the threshold angle of a common centre are all within the threshold angle of
each other. A long posting list is usually dominated by such a group, so its normalized centroid
makes a good centre.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.operators.joins import skew_aware_join

POSTING_LIST_KEYS = ["dimensions", "pivot"]

_ROUNDING_MARGIN = 1e-9


def find_cliques(postings: DataFrame, min_cosine: float) -> DataFrame:
    """Return `node` and `clique` for each vector close enough to a posting list's centroid.

    `postings` holds the entries of long posting lists, with the list size in `count`. A clique is
    identified by its list's pivot. A vector close to several centroids is assigned to the longest
    list's clique, which avoids splitting a group.
    """
    normalized_df = postings.withColumn(
        "unit", _normalized(F.col("embedding").cast("array<double>"))
    )
    centroids = (
        normalized_df.select(*POSTING_LIST_KEYS, F.posexplode("unit"))
        .groupBy(*POSTING_LIST_KEYS, "pos")
        # Sum as decimals so the result does not depend on row order.
        .agg(F.sum(F.col("col").cast("decimal(8, 6)")).cast("double").alias("total"))
        .groupBy(POSTING_LIST_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                "centre"
            )
        )
        .withColumn("centre", _normalized(F.col("centre")))
    )
    threshold = math.cos(math.acos(min_cosine) / 2) + _ROUNDING_MARGIN
    members = skew_aware_join(normalized_df, centroids, POSTING_LIST_KEYS).filter(
        _dot(F.col("unit"), F.col("centre")) >= threshold
    )
    return members.groupBy("node").agg(
        F.max_by("pivot", F.struct("count", "pivot")).alias("clique")
    )


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _normalized(vector: Column) -> Column:
    norms = F.array_repeat(F.sqrt(_dot(vector, vector)), F.size(vector))
    return F.zip_with(vector, norms, lambda value, norm: F.try_divide(value, norm))
