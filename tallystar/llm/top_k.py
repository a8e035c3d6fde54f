"""Exact top-k inner product search with term-at-a-time scoring.

A term is a vector dimension, and its postings are the candidates with a nonzero weight in that dimension. Queries
and candidates are hash-partitioned into blocks. Each pair of query and candidate blocks is scored in a task that
keeps the top k per query, and the partial results are then merged.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    flatten,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tallystar.llm.columns import is_finite_vector
from tallystar.sources.scratch import materialize

# Number of scores accumulated per batch, sized to fit in the CPU cache.
_SCORE_BATCH_SIZE = 2**17
# Postings that cover at least this fraction of a block are faster to add as a dense row.
_DENSITY_THRESHOLD = 1 / 16
_MATCH_SCHEMA = "query long, query_id long, vec_id long, score long"


class Postings(NamedTuple):
    """Inverted index of a block's nonzero weights. Term ``t`` has the entries ``offsets[t]:offsets[t + 1]``."""

    rows: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.offsets[term], self.offsets[term + 1])
        return self.rows[entries], self.weights[entries]


def top_k_matches(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``embedding``; other columns are ignored. A query never matches
    its own id, and ties go to the smaller id. Shorter vectors are treated as zero-padded. Rows with a null id,
    vector or component are dropped. Neither queries nor candidates are deduplicated. If either input is empty,
    so is the result. Weights whose scores could overflow 64 bits raise an error.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_side, num_query_blocks = _assign_blocks(queries, "query_block", block_rows)
    candidate_side, num_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", block_rows
    )
    block_keys = ["query_block", "candidate_block"]
    query_side = query_side.withColumn(
        "candidate_block", _explode_block_ids(num_candidate_blocks)
    ).groupBy(*block_keys)
    candidate_side = candidate_side.withColumn(
        "query_block", _explode_block_ids(num_query_blocks)
    ).groupBy(*block_keys)
    matches = query_side.cogroup(candidate_side).applyInArrow(
        lambda left, right: search_block(left, right, k), _MATCH_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. The result is null unless all components are finite."""
    return F.when(
        is_finite_vector(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_rows: int
) -> tuple[DataFrame, int]:
    """Distribute valid rows evenly across blocks, without skew from duplicate ids or vectors."""
    valid_df = vectors.filter(
        F.isnotnull("vec_id") & F.forall("embedding", F.isnotnull)
    )
    columns = [F.col("vec_id").cast("long"), F.col("embedding").cast("array<long>")]
    indexed_df = materialize(
        valid_df.select(*columns, F.monotonically_increasing_id().alias("row"))
    )
    num_blocks = indexed_df.count() // block_rows + 1
    return (
        indexed_df.withColumn(
            block_col, F.pmod(F.xxhash64("row"), F.lit(num_blocks)).cast("int")
        ),
        num_blocks,
    )


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` matches per query within one candidate block."""
    results = [np.empty((4, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        ids, query_ids, query_rows = (
            c.to_numpy()
            for c in (candidates["vec_id"], queries["vec_id"], queries["row"])
        )
        query_vecs = queries["embedding"].combine_chunks()
        candidate_vecs = candidates["embedding"].combine_chunks()
        dtype = _select_score_dtype(query_vecs, candidate_vecs)
        index = _build_inverted_index(candidate_vecs, dtype)
        mask_value = np.iinfo(dtype).min
        batch_size = max(_SCORE_BATCH_SIZE // len(ids), 1)
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            scores = np.zeros((len(query_ids[batch]), len(ids)), dtype)
            _accumulate_scores(
                scores, _build_inverted_index(query_vecs[batch], dtype), index
            )
            scores[query_ids[batch, None] == ids] = mask_value
            rows, cols = _select_top_k(scores, k, mask_value)
            results.append(
                np.stack(
                    [
                        query_rows[batch][rows],
                        query_ids[batch][rows],
                        ids[cols],
                        scores[rows, cols],
                    ]
                )
            )
    return pa.table(list(np.hstack(results)), ["query", "query_id", "vec_id", "score"])


def _select_score_dtype(*vector_arrays: pa.ListArray) -> type:
    """Return the narrower of int32 and int64 that holds every partial score, using the Cauchy-Schwarz bound."""
    bound = 1.0
    for weights, offsets in map(flatten, vector_arrays):
        bound *= np.sqrt(
            np.bincount(parent_indices(offsets), weights.astype(float) ** 2).max(
                initial=1
            )
        )
    if bound >= 0.999 * 2**63:
        raise OverflowError(
            "The weights are so large that a score might not fit 64 bits"
        )
    return np.int32 if bound < 2**30 else np.int64


def _build_inverted_index(vectors: pa.ListArray, dtype: type) -> Postings:
    weights, offsets = flatten(vectors)
    entries = np.flatnonzero(weights)
    terms = concat_ranges(0, np.diff(offsets))[entries]
    entries = entries[np.argsort(terms, kind="stable")]
    return Postings(
        parent_indices(offsets)[entries],
        weights[entries].astype(dtype),
        lengths_to_offsets(np.bincount(terms)),
    )


def _accumulate_scores(scores: np.ndarray, queries: Postings, index: Postings) -> None:
    """Add each term's weighted postings to the scores of the queries that contain it, in place."""
    num_candidates = scores.shape[1]
    for term in np.flatnonzero(np.diff(queries.offsets)[: len(index.offsets) - 1]):
        (rows, query_weights), (cols, weights) = queries.of(term), index.of(term)
        if len(cols) < _DENSITY_THRESHOLD * num_candidates:
            scores[np.ix_(rows, cols)] += np.outer(query_weights, weights)
        else:
            dense_weights = np.zeros(num_candidates, scores.dtype)
            dense_weights[cols] = weights
            scores[rows] += np.outer(query_weights, dense_weights)


def _select_top_k(
    scores: np.ndarray, k: int, mask_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` unmasked scores. Only scores at or above the k-th are sorted."""
    kth = max(scores.shape[1] - k, 0)
    thresholds = np.maximum(np.partition(scores, kth, axis=1)[:, kth], mask_value + 1)
    rows, cols = np.nonzero(scores >= thresholds[:, None])
    order = np.lexsort((cols, -scores[rows, cols], rows))
    top_indices = order[concat_ranges(0, np.bincount(rows)) < k]
    return rows[top_indices], cols[top_indices]
