"""Tests for sharding against a sequential best-fit decreasing reference that scans every bin for each group."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallystar.llm.balanced_tree import insert, pop_ceiling
from tallystar.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    find_min_capacity,
    write_shards,
)
from tests.llm.support import assert_conflicting_columns_preserved, make_corpus

sizes = st.lists(st.integers(0, 40), max_size=60)


def sequential_loads(group_sizes, capacity):
    loads = []
    for size in sorted(group_sizes, reverse=True):
        candidates = [
            (free_space, shard_id)
            for shard_id, load in enumerate(loads)
            if (free_space := max(capacity - load, 0)) >= size
        ]
        if candidates:
            loads[min(candidates)[1]] += size
        else:
            loads.append(size)
    return loads


def histogram(group_sizes):
    return sorted(Counter(group_sizes).items(), reverse=True)


def shard(docs_df, **limit):
    return assign_shards(
        docs_df, F.length("text"), group=F.col("text"), key=F.col("doc_id"), **limit
    )


def validate_shard_sizes(sharded_df, input_rows):
    """Assert that all rows are preserved, no group spans shards and slots are contiguous, then return shard sizes."""
    output_rows = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in output_rows) == Counter(input_rows)
    assert len({(row.text, row.shard) for row in output_rows}) == len(
        {row.text for row in output_rows}
    )
    rows_by_shard = defaultdict(list)
    for row in output_rows:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return [
        sum(len(row.text or "") for row in rows_by_shard[shard_id])
        for shard_id in range(len(rows_by_shard))
    ]


@given(st.sets(st.integers(0, 300)), st.lists(st.integers(0, 300)))
def test_tree_pops_ceiling_keys_and_stays_balanced(keys, lower_bounds):
    tree = None
    for key in sorted(keys):
        tree = insert(tree, (key,))
    for lower_bound in lower_bounds:
        expected = min(((key,) for key in keys if key >= lower_bound), default=None)
        actual, tree = pop_ceiling(tree, (lower_bound,))
        assert actual == expected
        keys = keys - set(actual or ())
        assert tree is None or tree.height <= 1.45 * math.log2(len(keys) + 2)


@given(sizes, st.integers(1, 60))
def test_histogram_packing_matches_sequential_packing(group_sizes, capacity):
    loads = Counter()
    for run in best_fit_decreasing(histogram(group_sizes), capacity):
        loads[run.shard] += run.size * (run.last - run.first + 1)
    assert [loads[shard_id] for shard_id in range(len(loads))] == sequential_loads(
        group_sizes, capacity
    )


@given(sizes, st.integers(1, 9))
def test_min_capacity_respects_shard_limit(group_sizes, max_shards):
    assert (
        len(
            sequential_loads(
                group_sizes, find_min_capacity(histogram(group_sizes), max_shards)
            )
        )
        <= max_shards
    )


def test_matches_sequential_packing_on_edge_cases(spark):
    rng = Random(1)
    rows = [(doc_id, f"{doc_id}" * rng.randint(1, 40)) for doc_id in range(200)]
    rows += [
        rows[0],
        (1, "other"),
        (None, "other"),
        (None, None),
        (300, None),
        (301, ""),
        (302, "x" * 200_000),
    ]
    sharded_df = shard(make_corpus(spark, rows), capacity=1_000)
    group_sizes = [
        len(text or "") * copies
        for text, copies in Counter(text for _, text in rows).items()
    ]
    assert validate_shard_sizes(sharded_df, rows) == sequential_loads(
        group_sizes, 1_000
    )
    assert_conflicting_columns_preserved(sharded_df)


def test_hot_group_gets_dedicated_shard_and_equal_size_groups_are_balanced(spark):
    rows = [
        (doc_id, f"{doc_id:05d}" if doc_id % 3 else "again") for doc_id in range(10_500)
    ]
    assert validate_shard_sizes(shard(make_corpus(spark, rows), shards=8), rows) == [
        17_500,
        *7 * [5_000],
    ]


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        shard(
            make_corpus(spark, [(doc_id, str(doc_id)) for doc_id in range(99)]),
            shards=2,
        ),
        str(tmp_path / "out"),
    )
    slots_per_shard = [
        pq.read_table(shard_dir)["slot"].to_pylist()
        for shard_dir in tmp_path.glob("out/shard=*")
    ]
    assert [
        list(range(len(slots))) for slots in slots_per_shard
    ] == slots_per_shard and sum(map(len, slots_per_shard)) == 99


def test_empty_input_returns_no_rows_and_missing_limit_raises(spark):
    assert shard(make_corpus(spark, []), shards=8).collect() == []
    with pytest.raises(ValueError, match="either"):
        shard(make_corpus(spark, []))
