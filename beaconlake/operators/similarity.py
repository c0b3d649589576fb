"""Exact set similarity joins, with sets represented as distinct (`owner`, `item`) rows.

Sets can be any size: items are only ever collected in buckets of about `ITEMS_PER_BUCKET`.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.functions.hashing import set_fingerprint
from beaconlake.operators.joins import skew_aware_join, repartition_fixed, tiled_join
from beaconlake.operators.ranking import first_row_per_key
from beaconlake.operators.totals import sum_by_key
from beaconlake.sources.scratch import materialize

# Items with the same frequency are hashed into this many tiers of the global item ordering.
TIERS_PER_FREQUENCY = 16
ITEMS_PER_BUCKET = 1024


def collapse_equivalent_elements(
    df: DataFrame, element_col: str, set_col: str
) -> DataFrame:
    """Deduplicate elements that belong to exactly the same sets, counting them in `copies`.

    Joining on the result makes any number of equivalent elements cost the same as one.
    """
    representatives_df = (
        df.groupBy(element_col)
        .agg(set_fingerprint(set_col).alias("_holders"))
        .groupBy("_holders")
        .agg(F.min(element_col).alias(element_col), F.count("*").alias("copies"))
    )
    return skew_aware_join(df, representatives_df.drop("_holders"), [element_col])


def find_overlapping_sets(members_df: DataFrame) -> DataFrame:
    """Find all pairs of owners that share at least one item.

    Returns `owner_a` < `owner_b`, `size_a`, `size_b`, `shared` and `jaccard`. Every joined pair
    contributes to the result, so none can be pruned; a tiled join spreads the work for hot items.
    """
    sizes_df = members_df.groupBy("owner").agg(F.count("*").alias("size"))
    owner_items_df = materialize(
        skew_aware_join(
            collapse_equivalent_elements(members_df, "item", "owner"),
            sizes_df,
            ["owner"],
        )
    )
    left_df = owner_items_df.withColumnsRenamed({"owner": "owner_a", "size": "size_a"})
    right_df = owner_items_df.withColumnsRenamed(
        {"owner": "owner_b", "size": "size_b"}
    ).drop("copies")
    overlap = F.col("shared")
    return (
        tiled_join(left_df, right_df, ["item"])
        .filter(F.col("owner_a") < F.col("owner_b"))
        .groupBy("owner_a", "owner_b", "size_a", "size_b")
        .agg(F.sum("copies").alias("shared"))
        .withColumn("jaccard", overlap / (F.col("size_a") + F.col("size_b") - overlap))
    )


def compute_union_sizes(
    owner_groups_df: DataFrame, group_members_df: DataFrame
) -> DataFrame:
    """Compute, per `owner`, the `size` of the union of its groups.

    The inputs are distinct (`owner`, `group`) and (`group`, `member`) rows. An owner's largest
    group is counted without expanding its members. Only members of its other groups are looked up.
    """
    members_df = materialize(
        collapse_equivalent_elements(group_members_df, "member", "group")
    )
    sizes_df = members_df.groupBy("group").agg(F.sum("copies").alias("size"))
    largest_df = materialize(
        first_row_per_key(
            skew_aware_join(owner_groups_df, sizes_df, ["group"]),
            ["owner"],
            [F.desc("size"), "group"],
        )
    )
    with_largest_df = skew_aware_join(
        owner_groups_df,
        largest_df.select("owner", F.col("group").alias("_largest")),
        ["owner"],
    )
    other_members_df = (
        tiled_join(
            with_largest_df.filter(F.col("group") != F.col("_largest")),
            members_df,
            ["group"],
        )
        .select(
            "owner",
            F.col("_largest").alias("group"),
            "member",
            F.col("copies").alias("size"),
        )
        .distinct()
    )
    extra_members_df = skew_aware_join(
        other_members_df, members_df, ["group", "member"], "left_anti"
    )
    return sum_by_key(
        ["owner"],
        largest_df.select("owner", "size"),
        extra_members_df.select("owner", "size"),
    )


def find_similar_sets(
    members_df: DataFrame,
    threshold: Fraction,
    *,
    min_shared: int = 1,
    across: str | None = None,
) -> DataFrame:
    """Find all pairs of owners whose sets have a Jaccard similarity of at least `threshold`.

    Returns `owner_a` < `owner_b`, `shared` (at least `min_shared`) and `jaccard`. `across` names an
    additional column, constant per owner, on which the two owners must differ.

    Uses prefix filtering with a positional bound (Xiao et al., "Efficient Similarity Joins for
    Near Duplicate Detection", 2008). Similar sets must share one of their rarest items, so only
    those are used as join keys, and an item common to all sets generates no candidate pairs.
    """
    # Encode each item as a compact surrogate id. Materializing the ids keeps them stable.
    item_stats_df = _compute_item_statistics(members_df, across).withColumn(
        "code", F.monotonically_increasing_id()
    )
    enriched_df = skew_aware_join(members_df, materialize(item_stats_df), ["item"])
    tier = F.col("frequency") * TIERS_PER_FREQUENCY + F.pmod(
        F.hash("item"), TIERS_PER_FREQUENCY
    )
    group_cols = (
        [across, (F.col(across) == F.col("main_group")).alias("is_main")]
        if across
        else []
    )
    items_df = materialize(
        enriched_df.select(
            "owner", F.col("code").alias("item"), tier.alias("tier"), *group_cols
        )
    )
    shared_items_df = items_df.filter(F.col("tier") >= 2 * TIERS_PER_FREQUENCY)
    owner_items_df = materialize(
        skew_aware_join(
            shared_items_df, _compute_tier_overlap_bounds(items_df), ["owner", "tier"]
        ).drop("tier")
    )
    prefixes_df = owner_items_df.filter(
        (F.col("reach") >= min_shared) & _meets_overlap_bound(threshold)
    )

    def meets_thresholds(overlap: Column) -> Column:
        union_size = F.col("small.size") + F.col("large.size") - overlap
        is_similar = overlap * threshold.denominator >= union_size * threshold.numerator
        return is_similar & (overlap >= min_shared)

    prefix_matches_df = _find_candidate_pairs(prefixes_df, threshold, across)
    candidates_df = (
        prefix_matches_df.filter(meets_thresholds(F.col("reach")))
        .drop("reach")
        .distinct()
    )
    overlap = F.col("shared")
    return (
        _count_shared_items(candidates_df, owner_items_df)
        .filter(meets_thresholds(overlap))
        .select(
            F.least("small.owner", "large.owner").alias("owner_a"),
            F.greatest("small.owner", "large.owner").alias("owner_b"),
            overlap,
            (overlap / (F.col("small.size") + F.col("large.size") - overlap)).alias(
                "jaccard"
            ),
        )
    )


def _compute_item_statistics(members_df: DataFrame, across: str | None) -> DataFrame:
    """Compute each item's `frequency` and, with `across`, its most common group as `main_group`."""
    if not across:
        return members_df.groupBy("item").agg(F.count("*").alias("frequency"))
    # An item found in only one group cannot match across groups, so treat it as having one owner.
    frequency = F.when(F.count("*") > 1, F.sum("count")).otherwise(1)
    main_group = F.max_by(across, F.struct("count", across))
    counts_df = members_df.groupBy("item", across).count()
    return counts_df.groupBy("item").agg(
        frequency.alias("frequency"), main_group.alias("main_group")
    )


def _compute_tier_overlap_bounds(items_df: DataFrame) -> DataFrame:
    """Compute the overlap upper bound `reach` per owner and tier, along with the set's `size`.

    `reach` counts the owner's items in that tier and all later tiers. Even a large set has few
    tiers, since n rows allow at most sqrt(2n) distinct frequencies.
    """
    owner_window = Window.partitionBy("owner")
    tier_counts_df = items_df.groupBy("owner", "tier").count()
    return tier_counts_df.select(
        "owner",
        "tier",
        F.sum("count").over(owner_window.orderBy(F.desc("tier"))).alias("reach"),
        F.sum("count").over(owner_window).alias("size"),
    )


def _count_shared_items(
    candidates_df: DataFrame, owner_items_df: DataFrame
) -> DataFrame:
    """Count the `shared` items of each overlapping (`small`, `large`) candidate pair.

    Each set is hashed into a power-of-two number of buckets, so each bucket of the larger set can
    overlap only one bucket of the smaller set.
    """

    def num_buckets(size_col: str) -> Column:
        return F.pow(
            F.lit(2), F.ceil(F.log2(F.ceil(F.col(size_col) / ITEMS_PER_BUCKET)))
        ).cast("bigint")

    bucket = F.pmod(F.xxhash64("item"), num_buckets("size")).alias("part")
    buckets_df = materialize(
        owner_items_df.groupBy("owner", bucket).agg(
            F.collect_list("item").alias("items")
        )
    )
    pairs_df = repartition_fixed(candidates_df, ["small", "large"])
    large_buckets_df = skew_aware_join(
        pairs_df.withColumn("owner", F.col("large.owner")), buckets_df, ["owner"]
    ).select(
        "small",
        "large",
        "small.owner",
        F.pmod("part", num_buckets("small.size")).alias("part"),
        F.col("items").alias("offered"),
    )
    grouped = skew_aware_join(large_buckets_df, buckets_df, ["owner", "part"]).groupBy(
        "small", "large"
    )
    return grouped.agg(
        F.sum(F.size(F.array_intersect("offered", "items"))).alias("shared")
    )


def _find_candidate_pairs(
    prefixes_df: DataFrame, threshold: Fraction, across: str | None
) -> DataFrame:
    """Return owner pairs that share a prefix item, as `small`, `large` and the lower `reach`."""
    # Matching a set of equal or greater size requires more overlap, which shortens the prefix.
    small_df = prefixes_df.filter(_meets_overlap_bound(2 * threshold / (1 + threshold)))
    large_df = prefixes_df
    join_keys = ["item"]
    if across:
        # The extra join key `lane` prevents an item's main group from joining with itself.
        is_main = F.col("is_main")
        target_flags = F.when(is_main, F.lit([False])).otherwise(F.lit([False, True]))
        small_df = small_df.withColumn("lane", F.explode(target_flags))
        large_df = large_df.withColumn("lane", is_main)
        join_keys.append("lane")

    def project_join_side(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *join_keys,
            F.struct("size", "owner").alias(side),
            F.col("reach").alias(f"{side}_reach"),
            F.col(across or "owner").alias(f"{side}_group"),
        )

    return (
        tiled_join(
            project_join_side(small_df, "small"),
            project_join_side(large_df, "large"),
            join_keys,
        )
        .filter(
            (F.col("small") < F.col("large"))
            & (F.col("small_group") != F.col("large_group"))
        )
        .select("small", "large", F.least("small_reach", "large_reach").alias("reach"))
    )


def _meets_overlap_bound(min_ratio: Fraction) -> Column:
    return F.col("reach") * min_ratio.denominator >= F.col("size") * min_ratio.numerator
