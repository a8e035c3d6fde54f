"""Sharding by best-fit-decreasing bin packing.

Groups of equal size are interchangeable, so the packing is computed from a histogram of group sizes. Each group then
looks up its shard by its rank among groups of the same size. The result matches the sequential algorithm exactly,
without collecting groups to the driver. Sizes that sum to n have fewer than sqrt(2n) distinct values.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.balanced_tree import insert, pop_ceiling
from tallystar.llm.columns import pack_columns, unpack_columns
from tallystar.llm.running_totals import with_running_total
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import materialize, self_contained

# Bounds join fan-out: a group joins only the ranges overlapping its page of ranks, however many shards its size spans.
_RANKS_PER_PAGE = 4096

Histogram = Sequence[tuple[int, int]]


class ShardRange(NamedTuple):
    """Assigns the groups of a given ``size`` ranked ``first`` to ``last`` (1-based, inclusive) to ``shard``."""

    size: int
    first: int
    last: int
    shard: int


def assign_shards(
    rows: DataFrame,
    size: Column,
    group: Column,
    key: Column,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within the shard, both numbered consecutively from 0.

    Rows in the same ``group`` go to the same shard. Pass either ``capacity`` to use as few shards of that size as the
    packing needs, or ``shards`` to balance the rows across at most that many. A group that exceeds the capacity gets
    its own shard. Slots are ordered by a hash of ``key``, giving each shard a deterministic pseudo-random order.

    Null or negative sizes are treated as 0, and rows with a null group form a single group. Ties between groups of
    equal size are broken by hash. Duplicate rows each get a slot. Empty input returns an empty result. Existing
    ``shard`` and ``slot`` columns are overwritten.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    size = F.greatest(size.cast("long"), F.lit(0))
    stored = materialize(
        pack_columns(
            rows, size=size, group=F.xxhash64(group), draw=F.xxhash64(key, group)
        )
    )
    assigned = lookup_join(
        stored, _assign_groups_to_shards(stored, capacity, shards), ["group"]
    )
    numbered = with_running_total(assigned, "shard", F.lit(1), "number")
    return unpack_columns(
        numbered, shard=F.col("shard").cast("int"), slot=F.col("number") - 1
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by ``shard``, with the rows in each file sorted by ``slot``."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


@self_contained
def _assign_groups_to_shards(
    stored: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    groups = materialize(stored.groupBy("group").agg(F.sum("size").alias("size")))
    size_counts = groups.groupBy("size").count().toArrow().to_pydict()
    histogram = sorted(zip(size_counts["size"], size_counts["count"]), reverse=True)
    ranges = best_fit_decreasing(
        histogram, capacity or find_min_capacity(histogram, shards)
    )
    ranges_df = stored.sparkSession.createDataFrame(
        pa.table(list(np.array(ranges, np.int64).reshape(-1, 4).T), ShardRange._fields)
    )
    pages = materialize(
        ranges_df.withColumn(
            "page", F.explode(F.sequence(_page("first"), _page("last")))
        )
    )
    ranked = with_running_total(
        groups.withColumn("draw", F.col("group")), "size", F.lit(1), "rank"
    )
    candidates = lookup_join(
        ranked.withColumn("page", _page("rank")), pages, ["size", "page"]
    )
    return candidates.filter(
        F.col("rank").between(F.col("first"), F.col("last"))
    ).select("group", "shard")


def _page(rank_col: str) -> Column:
    return F.floor(F.col(rank_col) / _RANKS_PER_PAGE)


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[ShardRange]:
    """Pack ``(size, count)`` pairs, given largest first, assigning each group to the fullest shard it fits in."""
    free_space_tree, num_shards, ranges = None, 0, []
    for size, count in histogram:
        num_assigned = 0
        while num_assigned < count:
            best_fit, free_space_tree = pop_ceiling(free_space_tree, (size,))
            free_space, shard = best_fit or (max(capacity, size), num_shards)
            num_shards = max(num_shards, shard + 1)
            # This shard remains the best fit for this size until it cannot hold another group.
            batch_count = (
                min(count - num_assigned, free_space // size) if size else count
            )
            ranges.append(
                ShardRange(size, num_assigned + 1, num_assigned + batch_count, shard)
            )
            free_space_tree = insert(
                free_space_tree, (free_space - batch_count * size, shard)
            )
            num_assigned += batch_count
    return ranges


def find_min_capacity(histogram: Histogram, shards: int) -> int:
    """Binary search upward from the balanced shard load for a capacity that needs at most ``shards`` shards."""

    def is_feasible(capacity: int) -> bool:
        return all(
            shard_range.shard < shards
            for shard_range in best_fit_decreasing(histogram, capacity)
        )

    lower_bound = _balanced_shard_load(histogram, shards)
    slack = 1
    while not is_feasible(lower_bound + slack):
        slack *= 4
    return lower_bound + bisect_left(
        range(lower_bound, lower_bound + slack), True, key=is_feasible
    )


def _balanced_shard_load(histogram: Histogram, shards: int) -> int:
    """Return the mean load of the remaining shards after each group larger than that mean gets its own shard."""
    total = sum(size * count for size, count in histogram)
    for size, count in histogram:
        if size * shards <= total:
            break
        total = total - size * count
        shards = shards - count
    return max(-(-total // shards), 1)
