"""Tests for bucket collisions and similarity components against a Python reference, plus shuffle volume checks."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tallystar.llm import set_similarity
from tallystar.llm.set_similarity import SetTable, shared_buckets, similar_components
from tallystar.plans.execution import recording
from tallystar.sources.scratch import materialize
from tests.llm.support import connected_components, similar
from tests.support import create_dataframe, collect_sorted_tuples

ENTRY_SCHEMA = "node long, bucket long"


def mostly_singleton_buckets(count):
    rng = Random(31)
    buckets = [rng.randrange(-(2**63), 2**63) for _ in range(count)]
    return buckets + buckets[:20] + buckets[:5] + [-(2**63), 0, 2**63 - 1] * 2


def expected_bucket_collisions(buckets):
    nodes_by_bucket = defaultdict(list)
    for node, bucket in enumerate(buckets):
        nodes_by_bucket[bucket].append(node)
    collisions = {
        bucket: nodes
        for bucket, nodes in nodes_by_bucket.items()
        if bucket is not None and len(nodes) > 1
    }
    return sorted(
        (bucket, node, len(nodes), nodes[0])
        for bucket, nodes in collisions.items()
        for node in nodes
    )


def test_singleton_buckets_are_not_shuffled_row_by_row(spark):
    buckets = mostly_singleton_buckets(20_000)
    with recording() as steps:
        collisions_df = shared_buckets(
            create_dataframe(spark, ENTRY_SCHEMA, enumerate(buckets))
        )
    assert collect_sorted_tuples(
        collisions_df, "bucket", "node", "members", "first"
    ) == expected_bucket_collisions(buckets)
    shuffled_row_count = sum(
        operator.metrics.get("shuffled rows", 0)
        for step in steps
        for operator in step.operators
    )
    assert 0 < shuffled_row_count < len(buckets) / 20


def test_hot_bucket_keeps_all_members_without_skewing_slices(spark, monkeypatch):
    monkeypatch.setattr(set_similarity, "BUCKETS_PER_SLICE", 100)
    buckets = mostly_singleton_buckets(10_000) + [7] * 5_000 + [None] * 2
    entries_df = materialize(
        create_dataframe(spark, ENTRY_SCHEMA, enumerate(buckets)).repartition(4)
    )
    assert collect_sorted_tuples(
        shared_buckets(entries_df), "bucket", "node", "members", "first"
    ) == expected_bucket_collisions(buckets)
    slice_sizes_df = (
        set_similarity._collect_bucket_slices(entries_df)
        .groupBy("slice")
        .agg(F.sum(F.size("buckets")))
    )
    assert max(size for _, size in collect_sorted_tuples(slice_sizes_df)) <= 200


@pytest.mark.parametrize("per_bucket", [6, 90])
def test_duplicate_elements_are_counted_once(spark, per_bucket):
    rng = Random(32)
    multisets = [rng.choices(range(12), k=rng.randint(4, 14)) for _ in range(90)]
    multisets_df = materialize(
        create_dataframe(spark, "node long, content array<long>", enumerate(multisets))
    )
    buckets_df = shared_buckets(
        multisets_df.select("node", F.floor(F.col("node") / per_bucket).alias("bucket"))
    )
    roots_df = similar_components(
        SetTable(multisets_df, lambda content: content, repeats=True), buckets_df, 75
    )

    def is_linked(i, j):
        return i // per_bucket == j // per_bucket and similar(
            set(multisets[i]), set(multisets[j]), 75
        )

    groups = connected_components(len(multisets), is_linked)
    assert (
        dict(collect_sorted_tuples(roots_df))
        == {node: min(group) for node, group in enumerate(groups) if node > min(group)}
        != {}
    )
