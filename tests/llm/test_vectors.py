"""Tests for embedding deduplication and top-k search against brute-force pairwise comparison."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallystar.llm.embedding_dedup import (
    link_similar_embeddings,
    compute_principal_axes,
)
from tallystar.llm.top_k import quantize, top_k_matches
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    connected_components,
    min_id,
    with_conflicting_columns,
)
from tests.support import create_dataframe, collect_sorted_tuples

INVALID_VECTORS = [
    None,
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [-math.inf, 1.0],
]


def vectors(spark, rows, element_type="double"):
    return with_conflicting_columns(
        create_dataframe(spark, f"vec_id long, embedding array<{element_type}>", rows)
    ).repartition(3)


def is_valid_vector(vector):
    return (
        vector is not None
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    )


def is_cosine_similar(left, right):
    if not (is_valid_vector(left) and is_valid_vector(right)):
        return False
    return (
        len(left) == len(right)
        and np.dot(left, right) / (np.linalg.norm(left) * np.linalg.norm(right)) >= 0.9
    )


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(9)
    centroids = rng.normal(size=(12, 24)) * np.geomspace(3, 0.3, 24)
    points = centroids[rng.geometric(0.3, 400) % 12] + rng.normal(0, 0.4, (400, 24))
    edge_cases = [
        *2 * INVALID_VECTORS,
        [0.0, 0.0],
        [0.0, -0.0],
        [],
        [],
        [1.0, 0.0],
        [0.9001, 0.4356],
        [0.8999, -0.4362],
        [3.0],
    ]
    embeddings = [
        *points.tolist(),
        *30 * [points[0].tolist()],
        (points[1] * 1e-30).tolist(),
        *edge_cases,
    ]
    rows = [
        *zip(rng.permutation(len(embeddings)).tolist(), embeddings),
        (None, embeddings[2]),
        (None, [5.0, 5.0, 5.0]),
    ]
    rows += [rows[3], (rows[4][0], [-1.0])]
    groups = connected_components(
        len(rows), lambda i, j: is_cosine_similar(rows[i][1], rows[j][1])
    )
    expected = []
    for index, ((vec_id, vector), group) in enumerate(zip(rows, groups)):
        component_id = min_id(rows[member][0] for member in group)
        n_links = sum(
            is_cosine_similar(vector, rows[member][1]) for member in group - {index}
        )
        expected.append((vec_id, n_links, component_id, vec_id == component_id))
    linked_df = link_similar_embeddings(vectors(spark, rows), tile_rows=50)
    assert Counter(
        collect_sorted_tuples(linked_df, "vec_id", "n_links", "component_id", "kept")
    ) == Counter(expected)
    assert_conflicting_columns_preserved(linked_df, "kept")


def test_counts_all_links_in_large_dense_cluster(spark):
    points = 1 + np.random.default_rng(10).normal(0, 0.02, (1_300, 8))
    linked_df = link_similar_embeddings(
        vectors(spark, enumerate(points.tolist()), "float"), tile_rows=700
    )
    assert set(collect_sorted_tuples(linked_df, "n_links", "component_id")) == {
        (1_299, 0)
    }


def test_first_bound_check_follows_dominant_principal_axes():
    points = np.random.default_rng(11).normal(size=(500, 32)) * np.repeat(
        [0.05, 1], [29, 3]
    )
    axes = compute_principal_axes(
        points / np.linalg.norm(points, axis=1, keepdims=True), 0.9
    )
    assert axes.stops == [2, 17, 32] and np.linalg.norm(axes.basis[29:, 0]) > 0.99


@pytest.mark.parametrize(
    "density, magnitude, k", [(1, 2, 5), (0.03, 10**6, 5), (0.5, 9, 400)]
)
def test_top_k_matches_brute_force(spark, density, magnitude, k):
    rng = Random(12)

    def make_random_vector():
        length = rng.choice([0, 9, 40])
        return [
            rng.randint(-magnitude, magnitude) * (rng.random() < density)
            for _ in range(length)
        ]

    valid_rows = [(vec_id, make_random_vector()) for vec_id in range(-20, 200)]
    valid_rows += [valid_rows[0], valid_rows[1], (10, make_random_vector())]
    vectors_df = vectors(
        spark, [*valid_rows, (None, [1]), (210, None), (220, [1, None])], "long"
    )
    expected = []
    for query_id, query in (row for row in valid_rows if row[0] % 10 == 0):
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in valid_rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    matches_df = top_k_matches(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        k,
        block_rows=20 if k > 5 else 90,
    )
    assert collect_sorted_tuples(matches_df) == sorted(expected)


def test_quantization_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors_df = vectors(
        spark, enumerate([[0.999, -0.001, 0.0], *INVALID_VECTORS]), "float"
    )
    assert collect_sorted_tuples(
        vectors_df.select(quantize(F.col("embedding"), 64))
    ) == [*5 * [(None,)], ((63, -1, 0),)]


def test_top_k_raises_if_scores_could_overflow(spark):
    vectors_df = vectors(spark, [(1, [2**32]), (2, [2**32])], "long")
    with pytest.raises(PythonException, match="might not fit"):
        top_k_matches(vectors_df, vectors_df, 1).collect()


def test_empty_input_returns_no_rows(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1.0])])
    assert link_similar_embeddings(empty_df).collect() == []
    assert [
        top_k_matches(*inputs, 3).count()
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [0, 0, 0]
