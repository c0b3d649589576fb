"""Connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.operators.joins import skew_aware_join, with_group_aggregates
from beaconlake.sources.scratch import materialize

UNHASHED_PASSES = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node`, `component` and `component_size` for the undirected edges (`a`, `b`).

    A component is identified by its smallest node ID. Self-loops are ignored.

    The graph is contracted until no edges remain: every node merges into the neighbour, or itself,
    with the lowest hash (Boegeholz et al., "In-database connected component analysis", 2020). The
    graph shrinks geometrically, so even long chains take a logarithmic number of passes, and the
    neighbours of a high-degree node are only ever aggregated. The first passes compare IDs instead
    of hashes, which contracts a star centred on its smallest node in a single pass.
    """
    edges = materialize(_canonicalize_edges(edges))
    contractions = []
    while not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        edges = materialize(
            _canonicalize_edges(_relabel(_relabel(edges, "a", leaders), "b", leaders))
        )

    roots = contractions.pop() if contractions else _choose_leaders(edges, seed=0)
    for leaders in reversed(contractions):
        roots = _relabel(leaders, "leader", roots)
    component_aggs = F.min("node").alias("component"), F.count("*").alias(
        "component_size"
    )
    return with_group_aggregates(materialize(roots), ["leader"], *component_aggs).drop(
        "leader"
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge (`a`, `b`) into two (`node`, `neighbour`) rows, one per direction."""
    directed_edges = [
        F.struct(F.col(node).alias("node"), F.col(neighbour).alias("neighbour"))
        for node, neighbour in (("a", "b"), ("b", "a"))
    ]
    return edges.select(F.inline(F.array(*directed_edges)))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(F.col("a") != F.col("b"))
    return non_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    node_key, neighbour_key = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("priority"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("node", "neighbour")
    )
    by_id = F.min(F.least("node", "neighbour"))
    by_hash = F.min(F.least(node_key, neighbour_key))["name"]
    leader = by_id if seed < UNHASHED_PASSES else by_hash
    return symmetrize_edges(edges).groupBy("node").agg(leader.alias("leader"))


def _relabel(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its leader, leaving unmatched nodes unchanged."""
    lookup = leaders.select(
        F.col("node").alias(node_col), F.col("leader").alias("_leader")
    )
    joined = skew_aware_join(df, lookup, [node_col], "left")
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).drop("_leader")
