"""Tests for source mixing against hand-computed targets."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallystar.llm.mixing import assign_round_robin_weights, explode_copies, plan_mix
from tallystar.plans.execution import formatted_plan, recording
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import create_dataframe, collect_sorted_tuples


def make_sized_docs(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, "doc_id long, source string, words long", rows)
    )


def make_mix_plan(docs_df, weights, **kwargs):
    weights_df = create_dataframe(
        docs_df.sparkSession, "source string, weight double", weights
    )
    return plan_mix(docs_df, weights_df, F.col("words"), key=F.col("doc_id"), **kwargs)


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs_df = make_sized_docs(
        spark, [(1, source, 1) for source in ("b", None, "B", "😀", "\uffff", "b")]
    )
    assert dict(
        collect_sorted_tuples(assign_round_robin_weights(docs_df, [1, 2, 3]))
    ) == {"B": 1, "b": 2, "\uffff": 3, "😀": 1, None: 2}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    rows = [
        (1, "tiny", 10),
        (2, "small", 100),
        (3, None, 700),
        (4, "big", 140),
        (5, "unlisted", 50),
        (6, "void", None),
    ]
    plan_df = make_mix_plan(
        make_sized_docs(spark, rows),
        [("tiny", 1), ("small", 1), (None, 1), ("big", 1), ("void", 1), ("absent", 9)],
    )
    assert dict(collect_sorted_tuples(plan_df, "source", "target")) == pytest.approx(
        {"tiny": 30, "small": 300, None: 335, "big": 335, "unlisted": 0, "void": 0}
    )
    assert collect_sorted_tuples(
        explode_copies(plan_df).where("doc_id IN (1, 5, 6)"), "doc_id", "copy"
    ) == [(1, 0), (1, 1), (1, 2)]


def test_mix_approximates_targets_regardless_of_row_order_and_partitioning(
    spark, large_spark
):
    rng = Random(13)
    rows = [
        (doc_id, rng.choice(["hot", "hot", "a", None]), int(rng.lognormvariate(5, 1)))
        for doc_id in range(4_000)
    ]
    rows += [
        *3 * [rows[0]],
        *50 * [(None, "a", 100)],
        (-1, "a", 0),
        (-2, "a", None),
        (-3, "a", -5),
    ]
    weights = [("hot", 1), ("a", 2), (None, 3)]
    with recording() as steps:
        plan_df = make_mix_plan(make_sized_docs(spark, rows), weights)
    plan_rows = plan_df.collect()
    assert Counter((row.doc_id, row.source, row.words) for row in plan_rows) == Counter(
        rows
    )
    for source, _ in weights:
        source_rows = [row for row in plan_rows if row.source == source]
        expected_copies = source_rows[0].target / source_rows[0].source_size
        assert {row.copies for row in source_rows} == {
            math.floor(expected_copies),
            math.ceil(expected_copies),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - expected_copies * len(source_rows)
            )
            < 1
        )
        assert abs(
            sum(row.copies * row.size for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)
    repartitioned_plan_df = make_mix_plan(
        make_sized_docs(large_spark, rows[::-1]).repartition(5), weights
    )
    assert collect_sorted_tuples(
        repartitioned_plan_df, "doc_id", "copies"
    ) == collect_sorted_tuples(plan_df, "doc_id", "copies")
    assert collect_sorted_tuples(
        make_mix_plan(make_sized_docs(spark, rows), weights, seed=1), "doc_id", "copies"
    ) != collect_sorted_tuples(plan_df, "doc_id", "copies")
    assert_conflicting_columns_preserved(plan_df, "size")
    assert not re.search(
        "Python|Pandas|InArrow",
        "".join([formatted_plan(plan_df), *(step.plan for step in steps)]),
    )


@pytest.mark.parametrize("rows, result", [([], []), ([(1, None, 0)], [(0.0, 0)])])
def test_empty_or_zero_size_input_yields_no_copies(spark, rows, result):
    assert (
        collect_sorted_tuples(
            make_mix_plan(make_sized_docs(spark, rows), [(None, 1)]), "target", "copies"
        )
        == result
    )
