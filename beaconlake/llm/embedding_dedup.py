"""Find near-duplicate embeddings by verifying candidate pairs from a pivot-permutation index.

Exact duplicates are collapsed first. Very long posting lists are split into sections by a second
pivot. Long sections are split into parts, and each pair of parts forms a tile processed by one
task. A tile emits a match count and one edge per vector rather than every matching pair. Parts of
the same near-duplicate clique are not compared, so a clique's cost is linear in its size.
"""

from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from beaconlake.llm.batches import (
    SliceFunction,
    as_lists,
    as_matrix,
    map_slices_with_init,
)
from beaconlake.llm.cliques import POSTING_LIST_KEYS, find_cliques
from beaconlake.llm.columns import is_finite_vector
from beaconlake.llm.forest import UnionFind
from beaconlake.llm.pivot_index import PivotIndex, are_disjoint_below, normalize_rows
from beaconlake.llm.sections import SECTION_KEYS, with_sections
from beaconlake.operators.graph import connected_components
from beaconlake.operators.joins import (
    skew_aware_join,
    repartition_fixed,
    with_group_aggregates,
)
from beaconlake.sources.scratch import materialize

MIN_COSINE = 0.95
PART_ROWS = 1024

_TILE_KEYS = [*SECTION_KEYS, "low_part", "high_part"]
_POSTING_COLUMNS = ["node", "copies", "embedding", "pivots", "sections"]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    index: PivotIndex = PivotIndex(),
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Cluster near duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows match if the index retrieves the pair and the cosine similarity of their `embedding`s,
    in double precision, is at least `min_cosine`. Identical vectors always match, including
    duplicate rows. `n_links` counts a row's direct matches, `component_id` is the smallest `vec_id`
    in its connected component, and `kept` is true for the rows with that id.

    Null, empty and zero vectors never match, nor do vectors with null or non-finite elements, or
    vectors of different dimensions. A row with a null id is matched as usual, but never provides
    the `component_id` and is never `kept`. Other columns are ignored. Empty input yields an empty
    result.
    """

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(index, min_cosine, tile)

    input_df = embeddings.select("vec_id", "embedding")
    is_valid = is_finite_vector("embedding") & F.exists(
        "embedding", lambda value: value != 0
    )
    init_assigner = partial(_make_pivot_assigner, index, input_df.count())
    vectors = materialize(
        input_df.filter(is_valid)
        .groupBy("embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumns({"node": _vector_digest(), "dimensions": F.size("embedding")})
        .withColumn(
            "pivots",
            map_slices_with_init(F.col("embedding"), "array<int>", init_assigner),
        )
    )
    postings = vectors.withColumn(
        "pivot", F.explode(F.slice("pivots", 1, index.posted))
    )
    long_lists = materialize(
        postings.groupBy(POSTING_LIST_KEYS).count().filter(F.col("count") > part_rows)
    )
    cliques = materialize(
        find_cliques(
            skew_aware_join(postings, long_lists, POSTING_LIST_KEYS), min_cosine
        )
    )
    postings = skew_aware_join(postings, cliques, ["node"], "left")
    tiles = _group_by_tile(
        with_sections(postings, long_lists, index.probes, part_rows), part_rows
    )
    verified_edges = tiles.applyInArrow(verify, "a binary, b binary, partners bigint")
    edges = materialize(
        verified_edges.union(_clique_edges(skew_aware_join(vectors, cliques, ["node"])))
    )

    nodes = input_df.select("vec_id", F.when(is_valid, _vector_digest()).alias("node"))
    component_id = F.coalesce("component_id", "vec_id")
    return skew_aware_join(
        nodes, _summarize_components(vectors, edges), ["node"], "left"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of `embedding` that identifies each distinct vector."""
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), "embedding")), 16, "0")
        for salt in range(2)
    )
    return F.unhex(F.concat(*hashes))


def _make_pivot_assigner(index: PivotIndex, vector_count: int) -> SliceFunction:
    get_pivots = cache(partial(index.pivots, vector_count=vector_count))

    def assign_pivots(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        pivot_ids = np.empty((len(vectors), index.described), np.int32)
        for dimensions in np.unique(lengths).tolist():
            dimension_mask = lengths == dimensions
            matrix = as_matrix(vectors.filter(dimension_mask))
            pivot_ids[dimension_mask] = index.describe(matrix, get_pivots(dimensions))
        return as_lists(pivot_ids)

    return assign_pivots


def _group_by_tile(postings: DataFrame, part_rows: int) -> GroupedData:
    """Replicate each posting to every tile that includes its part, then group by tile.

    Within a section, each clique gets a contiguous range of parts from `first` to `last`. Postings
    without a clique share one such range.
    """
    clique_sizes = postings.groupBy(*SECTION_KEYS, "clique").count()
    section_window = Window.partitionBy(SECTION_KEYS)
    part_count = F.ceil(F.col("count") / part_rows)
    last_part = F.sum(part_count).over(section_window.orderBy("clique")) - 1
    part_ranges = clique_sizes.select(
        *SECTION_KEYS,
        "clique",
        (last_part - part_count + 1).alias("first"),
        last_part.alias("last"),
        F.sum(part_count).over(section_window).alias("parts"),
    )
    split_ranges = materialize(part_ranges.filter(F.col("parts") > 1))
    # Skip a clique's own parts up front; generating and then filtering them would be quadratic.
    resume_part = F.when(F.isnull("clique"), F.col("first")).otherwise(
        F.col("last") + 1
    )
    paired_parts = F.concat(
        _range(F.lit(0), F.col("first")), _range(resume_part, F.col("parts"))
    )
    assigned_part = F.col("first") + F.pmod(
        F.xxhash64("node"), F.col("last") - F.col("first") + 1
    )
    tiled_postings = (
        skew_aware_join(
            postings, split_ranges, [*SECTION_KEYS, "clique"], "left", match_nulls=True
        )
        .fillna({"first": 0, "last": 0, "parts": 1})
        .withColumn("part", assigned_part)
        .select(*SECTION_KEYS, *_POSTING_COLUMNS, "part", F.explode(paired_parts))
        .withColumns(
            {"low_part": F.least("part", "col"), "high_part": F.greatest("part", "col")}
        )
    )
    return repartition_fixed(tiled_postings.drop("col"), _TILE_KEYS).groupBy(_TILE_KEYS)


def _range(start: Column, stop: Column) -> Column:
    """Return an array of the integers from `start` (inclusive) to `stop` (exclusive)."""
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())


def _clique_edges(members: DataFrame) -> DataFrame:
    """Return the edges and match counts that `_verify_tile` would produce within each clique."""
    aggregates = F.min("node").alias("a"), F.sum("copies").alias("size")
    return with_group_aggregates(members, ["dimensions", "clique"], *aggregates).select(
        "a",
        F.col("node").alias("b"),
        (F.col("size") - F.col("copies")).alias("partners"),
    )


def _verify_tile(index: PivotIndex, min_cosine: float, tile: pa.Table) -> pa.Table:
    """Check a tile's candidate pairs against the cosine similarity threshold.

    Returns each matched vector `b` with its union-find root `a` and matching row count `partners`.
    """
    tile = tile.sort_by("node")
    parts = tile["part"].to_numpy()
    copies = tile["copies"].to_numpy()
    low, high, pivot = (
        tile[name][0].as_py() for name in ("low_part", "high_part", "pivot")
    )
    left = np.flatnonzero(parts == low)
    right = np.flatnonzero(parts == high)
    pivot_ids = as_matrix(tile["pivots"], np.int32)
    candidates = index.candidates(pivot_ids[left], pivot_ids[right], pivot)
    if section := tile["section"][0].as_py():
        sections = as_matrix(tile["sections"], np.int32)
        candidates &= are_disjoint_below(section, sections[left], sections[right])
    if low == high:
        candidates = np.triu(candidates, 1)

    left_mask = candidates.any(axis=1)
    right_mask = candidates.any(axis=0)
    left, right = left[left_mask], right[right_mask]
    unit_vectors = normalize_rows(as_matrix(tile["embedding"]))
    is_match = candidates[left_mask][:, right_mask] & (
        unit_vectors[left] @ unit_vectors[right].T >= min_cosine
    )

    match_counts = np.zeros(len(tile), np.int64)
    match_counts[left] += is_match @ copies[right]
    match_counts[right] += copies[left] @ is_match
    union_find, (left_matches, right_matches) = UnionFind(len(tile)), np.nonzero(
        is_match
    )
    union_find.link(left[left_matches], right[right_matches])
    edges = pa.table(
        {
            "a": tile["node"].take(union_find.root),
            "b": tile["node"],
            "partners": match_counts,
        }
    )
    return edges.filter(match_counts > 0)


def _summarize_components(vectors: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute `n_links` and `component_id` for each distinct vector."""
    degrees = edges.groupBy(F.col("b").alias("node")).agg(
        F.sum("partners").alias("partners")
    )
    components = connected_components(edges).join(degrees, "node")
    members = skew_aware_join(vectors, components, ["node"], "left").select(
        "node",
        "first_id",
        (F.col("copies") - 1 + F.zeroifnull("partners")).alias("n_links"),
        F.coalesce("component", "node").alias("component"),
    )
    return with_group_aggregates(
        members, ["component"], F.min("first_id").alias("component_id")
    )
