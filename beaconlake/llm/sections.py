"""Split long posting lists into sections by a second pivot without losing candidate pairs.

The number of pivots is bounded, so lists grow with the corpus, and tiling cost is quadratic in list
length. Two candidates also share pivots other than their list's, and the lowest of these is in a
short prefix of both vectors' sorted pivots (prefix filtering). Each pivot in that prefix assigns
the vector to one section of the list.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.llm.cliques import POSTING_LIST_KEYS
from beaconlake.operators.joins import skew_aware_join
from beaconlake.sources.scratch import materialize

SECTION_KEYS = [*POSTING_LIST_KEYS, "section"]


def with_sections(
    postings: DataFrame, list_sizes: DataFrame, probes: int, rows_per_part: int
) -> DataFrame:
    """Explode each posting into one row per `section`, listing all its sections in `sections`.

    `list_sizes` must contain the `count` of at least the long lists. A list is split only if that
    reduces the number of tiled rows, which is not the case when all its vectors are similar.
    Postings in unsplit lists are assigned to section 0.
    """
    # Size sections at half a part on average so that most fit in a single tile.
    section_count = F.ceil(2 * probes * F.col("count") / rows_per_part).alias(
        "section_count"
    )
    long_lists = list_sizes.filter(F.col("count") > probes * rows_per_part).select(
        *POSTING_LIST_KEYS, section_count
    )
    long_list_postings = skew_aware_join(postings, long_lists, POSTING_LIST_KEYS)
    unsplit_costs = _estimate_tiled_rows(long_list_postings, [], rows_per_part, "whole")
    split_costs = _estimate_tiled_rows(
        _assign_sections(long_list_postings, probes),
        ["section"],
        rows_per_part,
        "divided",
    )
    cheaper_splits = unsplit_costs.join(split_costs, long_lists.columns).filter(
        F.col("divided") < F.col("whole")
    )
    lists_to_split = materialize(cheaper_splits.select(long_lists.columns))
    return _assign_sections(
        skew_aware_join(postings, lists_to_split, POSTING_LIST_KEYS, "left"), probes
    ).drop("section_count")


def _assign_sections(postings: DataFrame, probes: int) -> DataFrame:
    prefix_pivots = F.slice(
        F.sort_array(F.array_remove("pivots", F.col("pivot"))), 1, probes
    )
    sections = F.transform(
        prefix_pivots, lambda pivot: (pivot % F.col("section_count")).cast("int")
    )
    assigned = postings.withColumn(
        "sections", F.nvl2(F.col("section_count"), sections, F.lit([0]))
    )
    return assigned.withColumn("section", F.explode(F.array_distinct("sections")))


def _estimate_tiled_rows(
    postings: DataFrame,
    subgroup_keys: Sequence[str],
    rows_per_part: int,
    output_col: str,
) -> DataFrame:
    """Estimate the tiled rows per list, counting each posting once per part of non-clique rows."""
    tiled_rows = F.count("*") * (
        F.floor(F.count_if(F.isnull("clique")) / rows_per_part) + 1
    )
    subtotals = postings.groupBy(
        *POSTING_LIST_KEYS, "section_count", *subgroup_keys
    ).agg(tiled_rows.alias(output_col))
    return subtotals.groupBy(*POSTING_LIST_KEYS, "section_count").agg(
        F.sum(output_col).alias(output_col)
    )
