"""Tests of the generic operators against window functions and brute force, using small- and large-table plans."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallystar.functions.lists import distinct_items
from tallystar.operators.graphs import connected_components, page_rank
from tallystar.operators.items import count_pairs, find_frequent_itemsets, top_items
from tallystar.operators.joins import lookup_join, with_group_aggregates
from tallystar.operators.latest import latest_per_key, upsert
from tallystar.operators.numbering import add_row_numbers
from tallystar.operators.ranking import (
    with_percentile,
    quantile_position,
    with_rank,
    values_at_positions,
)
from tallystar.sources.scratch import materialize
from tests.support import create_dataframe, technologies, collect_sorted_tuples


@pytest.fixture(params=["spark", "large_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def create_skewed_dataframe(session):
    """Create a DataFrame where a third of the rows share one group and value. Both columns contain nulls."""
    rng = Random(3)
    values = [None, 0, -1, 1, -(2**62), 2**62, 2**62 + 1, *range(49_990, 50_010)]
    rows = [
        (i, rng.choice([None, 1, 2]), rng.choice(values)) if i % 3 else (i, 1, 50_000)
        for i in range(600)
    ]
    return create_dataframe(session, "id long, g int, v long", [*rows, (600, 9, 5)])


def test_ranks_and_percentiles_match_window_functions(session):
    df = create_skewed_dataframe(session)
    asc_window, desc_window = (
        Window.partitionBy("g").orderBy(order) for order in ("v", F.desc("v"))
    )
    non_null_df = df.dropna(subset="v")
    for window, is_descending in ((asc_window, False), (desc_window, True)):
        ranked_df = with_rank(df, ["g"], "v", descending=is_descending)
        assert collect_sorted_tuples(ranked_df, "id", "rank") == collect_sorted_tuples(
            non_null_df.select("id", F.rank().over(window))
        )
    expected = dict(
        collect_sorted_tuples(
            non_null_df.select("id", F.percent_rank().over(asc_window) * 100)
        )
    )
    actual = {
        key: float(value)
        for key, value in collect_sorted_tuples(
            with_percentile(df, ["g"], "v"), "id", "percentile"
        )
    }
    assert actual == pytest.approx(expected, abs=0.00501)


def test_quantiles_use_nearest_rank(session):
    df = create_skewed_dataframe(session)
    percentiles = (0, 1, 25, 50, 99, 100)
    result_df = values_at_positions(
        df,
        ["g"],
        "v",
        {f"p{p}": quantile_position(p) for p in percentiles},
        {"ids": F.col("id")},
        min_size=2,
    )
    expected = []
    for group in (None, 1, 2):
        group_rows = [
            (value, key)
            for value, key, g in collect_sorted_tuples(df, "v", "id", "g")
            if g == group and value is not None
        ]
        quantiles = [
            group_rows[max(-(-len(group_rows) * p // 100), 1) - 1][0]
            for p in percentiles
        ]
        expected.append(
            (group, len(group_rows), sum(key for _, key in group_rows), *quantiles)
        )
    assert collect_sorted_tuples(result_df) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(session, how):
    join_key = F.when(F.col("id") % 3 == 0, 1).when(
        F.col("id") % 3 == 1, F.col("id") % 40
    )
    df = session.range(6_000).select(join_key.alias("key"), "id")
    lookup_df = session.range(20).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    assert collect_sorted_tuples(
        lookup_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_large_lookup_join_distributes_skewed_key_across_partitions(large_spark):
    join_key = F.when(F.col("id") % 50 == 0, F.col("id")).otherwise(0)
    df = large_spark.range(200_000, numPartitions=32).withColumn("key", join_key)
    lookup_df = materialize(large_spark.range(200_000).toDF("key"))
    partition_sizes = [
        size
        for _, size in lookup_join(df, lookup_df, ["key"])
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 200_000 / 3


def test_group_aggregates_treat_null_key_as_a_group(session):
    df = materialize(
        create_dataframe(session, "g int, v int", [(None, 1), (None, 2), (5, 4)])
    )
    assert collect_sorted_tuples(
        with_group_aggregates(df, ["g"], total=F.sum("v"))
    ) == [(None, 1, 3), (None, 2, 3), (5, 4, 4)]


def test_row_numbers_are_consecutive_across_partitions(session):
    df = create_skewed_dataframe(session)
    expected_df = df.withColumn(
        "n", F.row_number().over(Window.partitionBy("g").orderBy("v", "id"))
    )
    assert collect_sorted_tuples(
        add_row_numbers(df, ["g"], ["v", "id"], "n")
    ) == collect_sorted_tuples(expected_df)


def test_upsert_replaces_entire_row_with_latest_record(spark):
    target_df = create_dataframe(
        spark, "id int, at int, v string", [(1, 0, "old"), (3, 0, "kept")]
    )
    updates_df = create_dataframe(
        spark, target_df.schema, [(1, 2, None), (1, 1, "early"), (2, 3, "new")]
    )
    merged_df = upsert(target_df, latest_per_key(updates_df, ["id"], ["at"]), ["id"])
    assert collect_sorted_tuples(merged_df, "id", "v") == [
        (1, None),
        (2, "new"),
        (3, "kept"),
    ]


@pytest.mark.parametrize(
    "collation, order",
    [(None, ["PHP", "Perl", "Python"]), ("en", ["Perl", "PHP", "python"])],
)
def test_top_items_breaks_ties_by_code_point_or_collation(spark, collation, order):
    counts_df = create_dataframe(
        spark,
        "item string, n int",
        [(name, 1) for name in ("python", "Python", "Perl", "PHP")],
    )
    assert collect_sorted_tuples(
        top_items(counts_df, [], "item", "n", 3, collation), "item_rank", "item"
    ) == list(enumerate(order, 1))


def test_count_pairs_handles_short_and_very_long_lists(spark):
    long_list = ";".join(f"item {i}" for i in range(150))
    answers = [None, "", "b;a;b", "item 1;a", long_list, long_list, " " * 600]
    expected = Counter(
        pair
        for answer in answers
        for pair in combinations(sorted(technologies(answer)), 2)
    )
    pair_counts_df = count_pairs(
        create_dataframe(spark, "answer string", zip(answers)), distinct_items("answer")
    )
    assert {
        (left, right): count
        for left, right, count in collect_sorted_tuples(pair_counts_df)
    } == expected


def test_finds_frequent_itemsets_of_every_size(spark):
    answers = ["a;b;c;d;e;f;g", "g;f;e;d;c;b;a;x", "a;c;y", "a;y", None]
    support_counts = Counter(
        ";".join(itemset)
        for answer in answers
        for size in range(2, 9)
        for itemset in combinations(sorted(technologies(answer)), size)
    )
    itemsets_df = find_frequent_itemsets(
        create_dataframe(spark, "answer string", zip(answers)),
        "answer",
        "abcdefgy",
        needed=2,
    )
    assert dict(collect_sorted_tuples(itemsets_df)) == {
        itemset: count for itemset, count in support_counts.items() if count >= 2
    }


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path_nodes = Random(5).sample(range(100, 400), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((99, leaf) for leaf in range(1, 99)),
        (500, 500),
    ]
    expected = dict.fromkeys(range(2, 100), 1) | dict.fromkeys(range(101, 400), 100)
    assert (
        dict(
            collect_sorted_tuples(
                connected_components(create_dataframe(spark, "a long, b long", edges))
            )
        )
        == expected
    )


def test_connected_components_with_large_table_plans(large_spark):
    edges_df = create_dataframe(large_spark, "a long, b long", [(3, 1), (3, 2), (8, 7)])
    assert collect_sorted_tuples(connected_components(edges_df)) == [
        (2, 1),
        (3, 1),
        (8, 7),
    ]


def test_page_rank_matches_power_iteration(session):
    nodes_df = materialize(create_dataframe(session, "node string", zip("abcd")))
    edges_df = create_dataframe(
        session,
        "source string, target string, weight long",
        [("a", "b", 3), ("a", "c", 1), ("b", "a", 5)],
    )
    transition_matrix = np.array(
        [[0, 0.75, 0.25, 0], [1, 0, 0, 0], [0.25] * 4, [0.25] * 4]
    )
    expected = np.full(4, 0.25) @ np.linalg.matrix_power(
        0.15 / 4 + 0.85 * transition_matrix, 3
    )
    scores_df = page_rank(nodes_df, materialize(edges_df), steps=3, damping=0.85)
    assert [score for _, score in collect_sorted_tuples(scores_df)] == pytest.approx(
        expected
    )
