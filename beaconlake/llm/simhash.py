"""Near-duplicate document detection using SimHash fingerprints and a Gray-order index.

Fingerprints are deduplicated before comparison, then partitioned into cells of bounded size so that
every near-duplicate pair shares a cell. Each cell is searched with a `GrayIndex`, and tasks emit
one edge per fingerprint instead of all matching pairs.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from beaconlake.functions import unique_column_name
from beaconlake.llm.batches import as_bytes, map_slices, run_starts
from beaconlake.llm.columns import sanitized_text
from beaconlake.llm.forest import UnionFind
from beaconlake.llm.gray_index import GrayIndex
from beaconlake.llm.identity import DocumentIdentity
from beaconlake.operators.graph import connected_components
from beaconlake.operators.joins import (
    skew_aware_join,
    repartition_fixed,
    with_group_aggregates,
)
from beaconlake.operators.totals import union_by_name
from beaconlake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
CELL_CAPACITY = 1 << 18

# A cell contains the fingerprints for which `fingerprint & mask == pattern`.
_CELL_KEYS = ["mask", "pattern"]


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, the 64-bit `fingerprint` of its `text`, and its `component_id`.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and
    `component_id` is the smallest `doc_id` in the connected component. Null texts and texts with no
    words have fingerprint zero and are matched normally. Duplicate rows are preserved. A row with a
    null id joins its group but never determines `component_id`, which is null if all ids in the
    group are null. Other columns are ignored, and empty input returns an empty result.
    """
    fingerprints = materialize(documents.select("doc_id", fingerprint(shingle_words)))
    representatives = _group_representatives(fingerprints, "doc_id", max_distance)
    joined = skew_aware_join(fingerprints, representatives, ["fingerprint"])
    return joined.select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from `find_near_duplicate_groups`.

    The row with the smallest `doc_id` is kept. Null ids sort last, and a row hash breaks ties.
    """
    identity = DocumentIdentity(documents)
    key_col = unique_column_name(documents, "_key")
    fingerprints = materialize(
        documents.select(identity.key.alias("key"), fingerprint(shingle_words))
    )
    representatives = _group_representatives(fingerprints, "key", max_distance).select(
        F.col("first").alias(key_col)
    )
    return identity.one_row_each(documents).join(
        representatives, identity.key == F.col(key_col), "left_semi"
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of `text`: the bits set in more than half of its word shingle hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text, shingle_words) for text in as_bytes(texts)
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_slices(sanitized_text(), "bigint", compute_fingerprints).alias(
        "fingerprint"
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, capacity: int = CELL_CAPACITY
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    """
    if not 1 <= 2**max_distance <= capacity:
        raise ValueError(f"max_distance must be from 0 to {capacity.bit_length() - 1}")
    cells = repartition_fixed(
        _assign_bounded_cells(fingerprints, max_distance, capacity), _CELL_KEYS
    )
    find_edges = partial(_find_edges_within_cells, max_distance)
    return cells.sortWithinPartitions(_CELL_KEYS).mapInArrow(
        find_edges, "a bigint, b bigint"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _group_representatives(
    fingerprints: DataFrame, order_col: str, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its group's minimum `order_col` value as `first`."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(order_col).alias(order_col))
    )
    components = connected_components(
        find_fingerprint_edges(distinct_fingerprints, max_distance)
    )
    component_lookup = components.withColumnRenamed("node", "fingerprint")
    with_components = skew_aware_join(
        distinct_fingerprints, component_lookup, ["fingerprint"], "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    representatives = with_group_aggregates(
        with_components, ["component"], F.min(order_col).alias("first")
    )
    return representatives.select("fingerprint", "first")


def _assign_bounded_cells(
    fingerprints: DataFrame, max_distance: int, capacity: int
) -> DataFrame:
    """Assign each fingerprint to several cells, splitting oversized cells without losing pairs."""
    cells = _split_cells(
        fingerprints.withColumn("mask", F.lit(0).cast("bigint")), [0], max_distance
    )
    bounded_cells = []
    while True:
        oversized_cells = materialize(
            cells.groupBy(_CELL_KEYS).count().filter(F.col("count") > capacity)
        )
        masks = [
            row.mask for row in oversized_cells.select("mask").distinct().collect()
        ]
        if not masks:
            return union_by_name(cells, *bounded_cells)
        bounded_cells.append(
            skew_aware_join(cells, oversized_cells, _CELL_KEYS, "left_anti")
        )
        oversized_members = skew_aware_join(
            cells, oversized_cells, _CELL_KEYS, "left_semi"
        )
        cells = materialize(
            _split_cells(oversized_members, masks, max_distance).distinct()
        )


def _split_cells(
    cells: DataFrame, masks: Sequence[int], max_distance: int
) -> DataFrame:
    """Split each cell by dividing its unmasked bits into `max_distance + 1` blocks.

    By the pigeonhole principle, a pair within `max_distance` matches on at least one block.
    """
    refined_masks = F.map_from_arrays(
        F.lit(masks).cast("array<bigint>"),
        F.array(*(F.lit(_refine_mask(mask, max_distance + 1)) for mask in masks)),
    )
    subcells = cells.select(
        "fingerprint", F.explode(refined_masks[F.col("mask")]).alias("mask")
    )
    return subcells.withColumn(
        "pattern", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )


def _refine_mask(mask: int, num_blocks: int) -> np.ndarray:
    bits = np.int64(1) << np.arange(64)
    unmasked_bits = bits[bits & mask == 0]
    return np.array(
        [
            np.bitwise_or.reduce(block) | mask
            for block in np.array_split(unmasked_bits, num_blocks)
        ]
    )


def _find_edges_within_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _align_batches_to_cells(batches):
        cell_ids = np.cumsum(_cell_starts(batch)) - 1
        index = GrayIndex(batch["fingerprint"].to_numpy().view(np.uint64), cell_ids)
        union_find = UnionFind(len(batch))
        for left, right in index.close_pairs(max_distance):
            union_find.link(left, right)
        nodes = index.fingerprints.view(np.int64)
        roots = nodes[union_find.root]
        yield pa.record_batch({"a": roots, "b": nodes}).filter(roots != nodes)


def _align_batches_to_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by cell so that no cell spans multiple batches."""
    pending_batches = []
    for batch in batches:
        last_cell_start = np.flatnonzero(_cell_starts(batch))[-1]
        if last_cell_start > 0:
            yield pa.concat_batches([*pending_batches, batch[:last_cell_start]])
            pending_batches = []
        pending_batches.append(batch[last_cell_start:])
    if pending_batches:
        yield pa.concat_batches(pending_batches)


def _cell_starts(batch: pa.RecordBatch) -> np.ndarray:
    return run_starts(*(batch[name].to_numpy() for name in _CELL_KEYS))
