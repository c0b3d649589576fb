"""Exact top-k search by integer inner product, using term-at-a-time scoring.

Candidates and queries are partitioned into blocks of bounded size, and each block pair is processed
in one task. The task builds an inverted index of its candidates with one posting list per
dimension. Each non-zero query term scatter-adds its weighted postings into a dense score array, and
a partial sort selects the local top k. Spark then merges these small results per query.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from beaconlake.llm.batches import positions_in_runs
from beaconlake.llm.columns import is_finite_vector
from beaconlake.operators.joins import repartition_fixed
from beaconlake.operators.ranking import top_n_per_key
from beaconlake.sources.scratch import materialize

QUANTIZATION_SCALE = 256
# Approximate maximum number of vector components per block. Larger blocks mean less replication.
BLOCK_COMPONENTS = 1 << 20

_BLOCK_PAIR_KEYS = ["query_block", "candidate_block"]
_SCORE_LIMITS = np.iinfo(np.int64)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: int = QUANTIZATION_SCALE,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Each component x is
    quantized to floor(`scale` * x). Ties go to the smaller `vec_id`, and candidates with the same
    id as the query are excluded.

    Rows with a null id, a null vector, or null or non-finite components are dropped. Rows are
    deduplicated, and different queries with the same id share one ranking. Shorter vectors,
    including empty ones, are treated as zero-padded. Components and scores saturate at the int64
    limits. The result is empty if either input is empty.
    """
    queries, candidates = (
        materialize(_quantize(df, scale)) for df in (queries, candidates)
    )
    n_query_blocks = _block_count(queries, block_components)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_candidate_blocks = max(
        _block_count(candidates, block_components), 2 * parallelism // n_query_blocks
    )
    blocked_queries = queries.withColumns(
        {
            "query_block": _hash_block_id(n_query_blocks),
            "candidate_block": _explode_block_ids(n_candidate_blocks),
        }
    )
    blocked_candidates = candidates.withColumns(
        {
            "query_block": _explode_block_ids(n_query_blocks),
            "candidate_block": _hash_block_id(n_candidate_blocks),
        }
    )
    block_pairs = _group_by_block_pair(blocked_queries).cogroup(
        _group_by_block_pair(blocked_candidates)
    )
    search = partial(_search_block, k)
    local_top_k = block_pairs.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    ranked = top_n_per_key(local_top_k, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


class _Postings:
    """Inverted index mapping each dimension to a block's non-zero rows and their weights."""

    def __init__(self, vectors: pa.ChunkedArray):
        lengths = pc.list_value_length(vectors).to_numpy()
        weights = pc.list_flatten(vectors).to_numpy()
        terms = positions_in_runs(lengths)
        rows = np.repeat(np.arange(len(lengths)), lengths)
        entries = np.flatnonzero(weights)
        entries = entries[np.argsort(terms[entries], kind="stable")]
        bounds = np.searchsorted(terms[entries], np.arange(1, lengths.max()))
        self._lists = list(
            zip(np.split(rows[entries], bounds), np.split(weights[entries], bounds))
        )
        self._size = len(lengths)
        self._largest = np.abs(weights.astype(float)).max(initial=0)

    def scores(self, query: np.ndarray) -> np.ndarray:
        may_overflow = np.abs(query.astype(float)).sum() * self._largest >= 2**62
        dtype = object if may_overflow else np.int64
        scores = np.zeros(self._size, dtype)
        for term in np.flatnonzero(query[: len(self._lists)]):
            rows, weights = self._lists[term]
            np.add.at(
                scores, rows, weights.astype(dtype, copy=False) * int(query[term])
            )
        return (
            scores.clip(_SCORE_LIMITS.min, _SCORE_LIMITS.max).astype(np.int64)
            if may_overflow
            else scores
        )


def _quantize(vectors: DataFrame, scale: int) -> DataFrame:
    weights = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * scale)
    )
    valid_vectors = vectors.filter(
        F.isnotnull("vec_id") & is_finite_vector("embedding")
    )
    distinct_vectors = valid_vectors.select("vec_id", "embedding").distinct()
    return distinct_vectors.select(
        F.col("vec_id").cast("bigint"), weights.alias("weights")
    )


def _block_count(vectors: DataFrame, block_components: int) -> int:
    (n_components,) = vectors.agg(F.sum(F.size("weights") + 1)).first()
    return math.ceil((n_components or 1) / block_components)


def _hash_block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "weights"), n_blocks).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _group_by_block_pair(vectors: DataFrame) -> GroupedData:
    return repartition_fixed(vectors, _BLOCK_PAIR_KEYS).groupBy(_BLOCK_PAIR_KEYS)


def _search_block(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        ids = candidates["vec_id"].to_numpy()
        postings = _Postings(candidates["weights"])
        for query_id, weights in zip(
            queries["vec_id"].to_numpy(), queries["weights"].to_numpy()
        ):
            eligible_idx = np.flatnonzero(ids != query_id)
            scores = postings.scores(weights)[eligible_idx]
            top_idx = _top_k_indices(scores, k)
            results.append(
                np.stack(
                    [
                        np.full(len(top_idx), query_id),
                        ids[eligible_idx[top_idx]],
                        scores[top_idx],
                    ]
                )
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return indices of the `k` highest scores without sorting. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
    )[:k]
