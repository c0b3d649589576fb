"""Mix sources to target weights by hierarchical budgeting, using only DataFrame functions.

A token budget is allocated top-down across domains, languages and sources. Budget that exceeds a
node's capacity is redistributed to its siblings, and to its ancestors' siblings only once the
parent's subtree is exhausted. Each leaf orders its documents by a seeded hash per epoch and selects
the longest prefix that fits its budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.functions import unique_column_name
from beaconlake.llm.columns import WORD_REGEX, map_lookup, sanitized_text, word_count
from beaconlake.operators.joins import skew_aware_join
from beaconlake.sources.scratch import materialize

LEVELS = ("domain", "lang", "source")
# Each pass aggregates a leaf's last epoch into 2 ** SLICE_BITS buckets, which keeps sorts to
# roughly that many rows per leaf.
SLICE_BITS = 8

_LEAF_KEYS = ["lang", "source"]


@dataclass(frozen=True)
class Recipe:
    """Data mixture configuration. Weights are relative to the siblings present in the corpus.

    `domains` maps sources to domains. Unlisted and null sources use `default_domain`, and unlisted
    and null names use `default_weight`. A weight of 0 excludes the node's subtree. The budget is
    `total_tokens` if set, otherwise `corpus_share` times the available tokens. No document is used
    more than `max_epochs` times, even if that leaves the budget unmet.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    default_domain: str = "web"
    default_weight: float = 1.0
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = [
            weight for level in LEVELS for weight in self._weights(level).values()
        ]
        amounts = [
            self.default_weight,
            self.total_tokens or 0,
            self.corpus_share,
            *weights,
        ]
        if self.max_epochs < 1 or not all(
            0 <= amount < float("inf") for amount in amounts
        ):
            raise ValueError(
                "weights and budgets must be finite and not negative, epochs positive"
            )

    def weight(self, level: str) -> Column:
        weights = {name: float(weight) for name, weight in self._weights(level).items()}
        return map_lookup(weights, F.col(level), float(self.default_weight))

    def _weights(self, level: str) -> Mapping[str, float]:
        return getattr(self, f"{level}_weights")


def mix_documents(
    documents: DataFrame, recipe: Recipe, tokens: Column | None = None
) -> DataFrame:
    """Return the sampled rows with all columns, once per zero-based `epoch` that selects them.

    `tokens` is a document's token count and defaults to the word count of `text`. Documents without
    tokens, such as null and empty texts, are never selected. Texts are not truncated, so a leaf can
    fall short of its budget by less than the size of the next document. A null `lang` or `source`
    is treated as a regular value. Rows with the same `doc_id` and text are selected or dropped
    together. The result does not depend on partitioning. An existing `epoch` column is overwritten,
    and empty input returns an empty result.
    """
    token_count = _size(tokens)
    document_sizes = materialize(
        documents.select(
            *_LEAF_KEYS, token_count.alias("tokens"), _name().alias("name")
        )
    )
    plans = _build_sampling_plans(document_sizes.filter(F.col("tokens") > 0), recipe)

    plan_col = unique_column_name(documents, "_plan")
    with_plans = skew_aware_join(
        documents,
        plans.withColumnRenamed("plan", plan_col),
        _LEAF_KEYS,
        match_nulls=True,
    )
    full_epochs = F.col(plan_col)["whole_epochs"]
    cutoff_key = F.col(plan_col)["first_left_out"]
    is_in_prefix = _place(recipe, full_epochs, _name()) < cutoff_key
    num_epochs = full_epochs + is_in_prefix.cast("int")
    has_tokens = (
        sanitized_text().rlike(WORD_REGEX) if tokens is None else token_count > 0
    )
    selected = with_plans.filter(has_tokens & (num_epochs > 0))
    return selected.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), num_epochs - 1))
    ).drop(plan_col)


def compute_leaf_budgets(
    documents: DataFrame, recipe: Recipe, tokens: Column | None = None
) -> DataFrame:
    """Return the available `tokens` and allocated `budget` per `domain`, `lang` and `source`.

    These are the budgets used by `mix_documents`. Leaves with no tokens, or with a weight of 0 at
    any level, are excluded.
    """
    leaves = (
        documents.groupBy(_LEAF_KEYS)
        .agg(F.sum(F.greatest(_size(tokens), F.lit(0))).alias("tokens"))
        .withColumn(
            "domain", map_lookup(recipe.domains, F.col("source"), recipe.default_domain)
        )
        .filter(F.least("tokens", *map(recipe.weight, LEVELS)) > 0)
    )
    leaves = materialize(leaves)
    total_budget = recipe.total_tokens
    if total_budget is None:
        total_budget = round(
            recipe.corpus_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
        )

    budgets = None
    for depth, level in enumerate(LEVELS):
        parent_keys = LEVELS[:depth]
        nodes = leaves.groupBy(*parent_keys, level).agg(F.sum("tokens").alias("tokens"))
        if parent_keys:
            nodes = skew_aware_join(
                nodes, budgets.drop("tokens"), parent_keys, match_nulls=True
            )
        else:
            nodes = nodes.withColumn("budget", F.lit(total_budget).cast("bigint"))
        budgets = _allocate_budget(nodes, parent_keys, level, recipe)
    return budgets


def _size(tokens: Column | None) -> Column:
    return word_count() if tokens is None else tokens.cast("bigint")


def _name() -> Column:
    return F.xxhash64("doc_id", "text")


def _place(recipe: Recipe, epoch: Column, document_hash: Column) -> Column:
    """Return a document's pseudorandom sort key, giving each epoch a different order."""
    return F.xxhash64(F.lit(recipe.seed), epoch, document_hash)


def _allocate_budget(
    nodes: DataFrame, parent_keys: Sequence[str], level: str, recipe: Recipe
) -> DataFrame:
    """Replace the parent's `budget` on each node with the node's share of it.

    Each sibling gets min(capacity, rate * weight). When sorted by capacity / weight, a prefix of
    the siblings is at capacity. Each possible prefix implies a rate, and the maximum is the correct
    one. Shares are rounded as running totals so that no tokens are lost to rounding.
    """
    weight = recipe.weight(level)
    capacity = F.col("tokens") * recipe.max_epochs
    sibling_window = Window.partitionBy(*parent_keys or [F.lit(True)])
    ascending_window = sibling_window.orderBy(capacity / weight, level)
    preceding_window = ascending_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = ascending_window.rowsBetween(Window.unboundedPreceding, 0)
    descending_window = sibling_window.orderBy(
        (capacity / weight).desc(), F.desc(level)
    )

    remaining_budget = F.col("budget") - F.zeroifnull(
        F.sum(capacity).over(preceding_window)
    )
    return (
        nodes.withColumn(
            "rate", remaining_budget / F.sum(weight).over(descending_window)
        )
        .withColumn(
            "share", F.least(capacity, F.max("rate").over(sibling_window) * weight)
        )
        .withColumn(
            "reached", F.round(F.sum("share").over(cumulative_window)).cast("bigint")
        )
        .withColumn(
            "budget", F.col("reached") - F.lag("reached", 1, 0).over(ascending_window)
        )
        .select(
            *parent_keys, level, "tokens", F.least("budget", capacity).alias("budget")
        )
    )


def _build_sampling_plans(document_sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Build a `plan` per leaf: `whole_epochs` and the next epoch's cutoff key, `first_left_out`.

    Sort keys are hashes, so their leading bits split a leaf into evenly sized buckets. The bucket
    that exhausts the budget is split repeatedly, until it would be small even if one leaf held the
    whole corpus.
    """
    budgets = compute_leaf_budgets(document_sizes, recipe, F.col("tokens")).select(
        *_LEAF_KEYS,
        F.expr("budget div tokens").cast("int").alias("whole_epochs"),
        (F.col("budget") % F.col("tokens")).alias("room"),
    )
    candidates = skew_aware_join(
        document_sizes, materialize(budgets), _LEAF_KEYS, match_nulls=True
    ).withColumn("place", _place(recipe, F.col("whole_epochs"), F.col("name")))
    for prefix_bits in range(
        SLICE_BITS, document_sizes.count().bit_length(), SLICE_BITS
    ):
        bucketed = candidates.withColumn(
            "slice", F.shiftright("place", 64 - prefix_bits)
        )
        cutoff_buckets = materialize(
            _first_overflow(bucketed, "slice").drop("whole_epochs")
        )
        candidates = materialize(
            skew_aware_join(
                bucketed.drop("room"),
                cutoff_buckets,
                [*_LEAF_KEYS, "slice"],
                match_nulls=True,
            )
        )
    plan = F.struct("whole_epochs", F.col("place").alias("first_left_out"))
    return materialize(
        _first_overflow(candidates, "place").select(*_LEAF_KEYS, plan.alias("plan"))
    )


def _first_overflow(candidates: DataFrame, order_col: str) -> DataFrame:
    """Find each leaf's first over-budget `order_col` value and the budget (`room`) left for it."""
    totals = candidates.groupBy(*_LEAF_KEYS, "whole_epochs", "room", order_col).agg(
        F.sum("tokens").alias("own")
    )
    preceding_tokens = F.sum("own").over(
        Window.partitionBy(_LEAF_KEYS).orderBy(order_col)
    ) - F.col("own")
    remaining_budgets = totals.withColumn("room", F.col("room") - preceding_tokens)
    return remaining_budgets.filter(
        (F.col("room") >= 0) & (F.col("room") < F.col("own"))
    ).drop("own")
