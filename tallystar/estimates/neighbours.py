"""Approximate nearest-neighbour search for respondents in the same country with similar technology sets.

Identical sets are deduplicated. The distinct sets are sorted by MinHash label in each tree of an LSH forest, and each
is compared with its neighbours in sort order by exact Jaccard similarity. Trees are added until the mean probability
of missing a clearly better match is small (as in Aumueller et al., 2019), so the guarantee holds for any set size.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.analytics.technologies import with_toolset
from tallystar.functions.lists import SEPARATOR
from tallystar.jobs import job
from tallystar.operators.joins import lookup_join, get_shuffle_partitions
from tallystar.sources.scratch import materialize, self_contained
from tallystar.star import read_star

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stop once the expected fraction of sets with a missed match better by SIMILARITY_TOLERANCE is at most MISS_RATE.
MISS_RATE = 0.05
SIMILARITY_TOLERANCE = 0.1

TREES_PER_ROUND = 8
LABEL_LENGTH = 12
# Number of neighbours on each side that a set is compared with in every tree.
NEIGHBOUR_WINDOW = 4

# For sorting, each label is packed into long columns of two MinHash values each.
_LABEL_COLUMNS = [f"label_{offset}" for offset in range(0, LABEL_LENGTH, 2)]


@self_contained
def _find_nearest_sets(toolsets: DataFrame) -> DataFrame:
    """Return the best ``match`` (similarity and id) for each single-respondent set, keyed by ``first_id``."""
    repartitioned_df = toolsets.repartition(
        get_shuffle_partitions(toolsets), "first_id"
    )
    is_unique = (F.col("first_id") == F.col("last_id")).alias("is_alone")
    hashes = F.transform(
        F.split("toolset", SEPARATOR), lambda item: F.hash(item)
    ).alias("hashes")
    hashed_df = materialize(
        repartitioned_df.select("country_id", "first_id", is_unique, "toolset", hashes)
    )
    matches_df = None
    for first_tree in count(0, TREES_PER_ROUND):
        round_df = _search_forest(
            hashed_df, range(first_tree, first_tree + TREES_PER_ROUND)
        )
        matches_df = materialize(
            round_df if matches_df is None else _merged(round_df, matches_df)
        )
        # A tree finds a set of similarity s if the labels match up to the searched depth, with probability s^depth.
        threshold = F.least(
            F.col("match.similarity") + SIMILARITY_TOLERANCE, F.lit(1.0)
        )
        miss_prob = F.aggregate(
            "depths",
            F.lit(1.0),
            lambda acc, depth: acc * (1 - F.zeroifnull(threshold**depth)),
        )
        # The similarity of any other set is at most that of a superset with one extra item.
        can_improve = threshold < F.col("size") / (F.col("size") + 1)
        if (
            matches_df.agg(F.avg(F.when(can_improve, miss_prob).otherwise(0))).first()[
                0
            ]
            or 0
        ) <= MISS_RATE:
            return matches_df.select("first_id", "match")


def _merged(round_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    previous_df = matches_df.select(
        "first_id", F.struct("match", "depths").alias("earlier")
    )
    best_match = F.greatest("match", "earlier.match")
    depths = F.concat("depths", "earlier.depths")
    joined_df = round_df.join(previous_df.hint("merge"), "first_id")
    return joined_df.select(
        "first_id", "size", best_match.alias("match"), depths.alias("depths")
    )


def _search_forest(hashed_df: DataFrame, trees: range) -> DataFrame:
    """Find each set's best neighbour across the given trees.

    ``depths`` holds, per tree, the minimum depth at which the set was compared with all sets sharing its label prefix.
    """
    schema = ", ".join(
        [
            hashed_df.drop("hashes").schema.toDDL(),
            *(f"{name} long" for name in ("tree", *_LABEL_COLUMNS)),
        ]
    )
    labelled_df = hashed_df.mapInArrow(
        lambda batches: (
            out for batch in batches for out in _compute_tree_labels(batch, trees)
        ),
        schema,
    )
    # Range-partition on the sort key, since partitioning by country would be skewed by large countries.
    sort_cols = ["tree", "country_id", *_LABEL_COLUMNS, "first_id"]
    sorted_df = labelled_df.repartitionByRange(
        get_shuffle_partitions(hashed_df), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    schema = (
        "first_id long, tree long, size int, similarity double, id long, depth long"
    )
    candidates_df = sorted_df.mapInArrow(
        _compare_sorted_neighbours, schema
    ).repartition("first_id")

    # Pivot to one column per tree so that the aggregation uses only primitive numeric types.
    def get_tree_value(tree: int, name: str) -> Column:
        return F.max(F.when(F.col("tree") == tree, F.col(name))).alias(name)

    best_match = F.greatest(
        *(
            F.struct(get_tree_value(tree, "similarity"), get_tree_value(tree, "id"))
            for tree in range(len(trees))
        )
    )
    depths = F.array(*(get_tree_value(tree, "depth") for tree in range(len(trees))))
    return candidates_df.groupBy("first_id", "size").agg(
        best_match.alias("match"), depths.alias("depths")
    )


def _compute_tree_labels(
    batch: pa.RecordBatch, trees: range
) -> Iterator[pa.RecordBatch]:
    """Yield the batch once per tree with that tree's MinHash labels. ``tree`` is the index within the round."""
    items = batch["hashes"].flatten().dictionary_encode()
    sizes = batch["hashes"].value_lengths().to_numpy()
    hashes = items.dictionary.to_numpy()
    item_indices = items.indices.to_numpy().astype(np.intp)
    offsets = np.cumsum(sizes) - sizes
    for tree_index, tree in enumerate(trees):
        seeds = range(tree * LABEL_LENGTH, (tree + 1) * LABEL_LENGTH)
        minhashes = [
            np.minimum.reduceat(_rehash(hashes, seed)[item_indices], offsets)
            for seed in seeds
        ]
        labelled = batch.drop_columns("hashes").append_column(
            "tree", pa.repeat(tree_index, len(batch))
        )
        for name, high, low in zip(_LABEL_COLUMNS, minhashes[::2], minhashes[1::2]):
            labelled = labelled.append_column(
                name, pa.array((high << 32) + low + 2**31)
            )
        yield labelled


def _rehash(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Mix the seed into existing 32-bit MurmurHash3 values, so that each item's text is hashed only once."""

    def rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
        return words << bits | words >> 32 - bits

    word = rotate_left(np.array([seed], np.uint32) * 0xCC9E2D51, 15) * 0x1B873593
    state = (rotate_left(hashes.view(np.uint32) ^ word, 13) * 5 + 0xE6546B64) ^ 4
    for bits, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> bits) * factor
    return state.view(np.int32).astype(np.int64)


def _compare_sorted_neighbours(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compare neighbours in a sorted partition, buffering each batch's last rows to compare with the next batch."""
    buffer = None
    start = 0
    overlap = NEIGHBOUR_WINDOW + 1
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        end = max(len(buffer) - overlap, start)
        yield _compare(buffer, slice(start, end))
        buffer = buffer[max(end - overlap, 0) :]
        start = min(end, overlap)
    if buffer is not None:
        yield _compare(buffer, slice(start, None))


def _compare(batch: pa.RecordBatch, output_slice: slice) -> pa.RecordBatch:
    """Return the best neighbour and ``depth`` of each single-respondent set in ``output_slice``.

    Ties are broken by the highest id.
    """
    tree = batch["tree"].to_numpy()
    country = batch["country_id"].dictionary_encode("encode").indices.to_numpy()
    groups = tree * len(batch) + country
    ids = batch["first_id"].fill_null(-(2**63)).to_numpy()
    items = pc.split_pattern(batch["toolset"], SEPARATOR)
    sizes = items.value_lengths().to_numpy()
    indices = np.arange(len(batch))
    best_idx = indices.copy()
    best_sim = np.zeros(len(batch))
    for offset, shared in enumerate(_count_shared_items(items), 1):
        left = slice(None, -offset)
        right = slice(offset, None)
        jaccard = (
            (groups[left] == groups[right])
            * shared[left]
            / (sizes[left] + sizes[right] - shared[left])
        )
        for src, dst in ((left, right), (right, left)):
            is_better = (jaccard > best_sim[src]) | (jaccard == best_sim[src]) & (
                ids[dst] > ids[best_idx[src]]
            )
            best_idx[src], best_sim[src] = np.where(
                is_better, indices[dst], best_idx[src]
            ), np.maximum(jaccard, best_sim[src])
    depths = _compute_covered_depths(batch, groups)
    columns = {
        "first_id": batch["first_id"],
        "tree": tree,
        "size": sizes,
        "similarity": best_sim,
        "id": batch["first_id"].take(best_idx),
        "depth": pa.array(depths, mask=depths > LABEL_LENGTH),
    }
    return pa.record_batch(columns)[output_slice].filter(
        batch["is_alone"][output_slice]
    )


def _count_shared_items(items: pa.ListArray) -> np.ndarray:
    """Return the intersection size of sets ``i`` and ``i + offset`` for each offset from 1 to ``NEIGHBOUR_WINDOW``."""
    codes = items.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    stride = len(items) + NEIGHBOUR_WINDOW
    # After sorting by item and then by set, an item's entries for neighbouring sets are also within the window.
    entries = np.sort(codes * stride + pc.list_parent_indices(items).to_numpy())
    set_indices = entries % stride
    counts = np.zeros((NEIGHBOUR_WINDOW + 2) * len(items), np.int64)
    for step in range(1, NEIGHBOUR_WINDOW + 1):
        offsets = np.minimum(entries[step:] - entries[:-step], NEIGHBOUR_WINDOW + 1)
        counts += np.bincount(
            offsets * len(items) + set_indices[:-step], minlength=len(counts)
        )
    return counts.reshape(NEIGHBOUR_WINDOW + 2, -1)[1:-1]


def _compute_covered_depths(batch: pa.RecordBatch, groups: np.ndarray) -> np.ndarray:
    """Return the length of each label's shortest prefix not shared with either label just outside its window.

    A missing label is treated as sharing no prefix.
    """
    left = slice(None, -NEIGHBOUR_WINDOW - 1)
    right = slice(NEIGHBOUR_WINDOW + 1, None)
    prefix_matches = groups[left] == groups[right]
    prefix_length = prefix_matches.astype(np.int64)
    depths = np.zeros(len(batch), np.int64)
    for name in _LABEL_COLUMNS:
        packed_pair = batch[name].to_numpy()
        for prefix in (packed_pair >> 32, packed_pair):
            prefix_matches &= prefix[left] == prefix[right]
            prefix_length += prefix_matches
    depths[left] = prefix_length
    depths[right] = np.maximum(depths[right], prefix_length)
    return depths


@job
@self_contained
def approx_nearest_respondent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each respondent's approximate nearest neighbour by toolset within their country.

    The reported Jaccard similarity is exact. Which of several similar respondents is returned depends on how
    Spark partitions the data.
    """
    respondents_df = with_toolset(read_star(spark, data_dir).facts).select(
        "response_id", "country_id", "toolset"
    )
    grouped = respondents_df.groupBy("country_id", "toolset")
    toolsets = materialize(
        grouped.agg(
            F.min("response_id").alias("first_id"),
            F.max("response_id").alias("last_id"),
        )
    )
    first_id = F.col("first_id")
    last_id = F.col("last_id")
    exact_df = lookup_join(
        respondents_df,
        materialize(toolsets.filter(first_id != last_id)),
        ["country_id", "toolset"],
    ).select(
        "response_id",
        "country_id",
        F.when(F.col("response_id") == first_id, last_id)
        .otherwise(first_id)
        .alias("neighbor_id"),
        F.lit(1.0).alias("similarity"),
    )
    similarity = F.col("match.similarity")
    approx_df = lookup_join(toolsets, _find_nearest_sets(toolsets), ["first_id"])
    return exact_df.union(
        approx_df.select(
            first_id,
            "country_id",
            F.when(similarity > 0, F.col("match.id")),
            similarity,
        )
    )
