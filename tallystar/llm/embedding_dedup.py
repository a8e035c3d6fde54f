"""Exact near-duplicate detection for embeddings, using tiled comparisons along their principal axes.

Identical vectors are deduplicated first. The distinct vectors are sorted by their first principal coordinate and
split into tiles, and a tile pair is skipped if that coordinate alone rules out a match. Within a tile pair, the dot
product of the leading coordinates plus the product of the residual norms is an upper bound on cosine similarity.
More coordinates are added only for vectors that still have a candidate whose bound reaches the threshold. Each task
emits per-vector link counts and a spanning forest of the links, never the full list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.columns import (
    fingerprint,
    is_finite_vector,
    pack_columns,
    unpack_columns,
)
from tallystar.llm.components import with_component_min
from tallystar.llm.tasks import share
from tallystar.operators.graphs import connected_components
from tallystar.operators.joins import lookup_join
from tallystar.operators.numbering import add_row_numbers
from tallystar.sources.scratch import materialize, self_contained

# Bounds are computed in float32, in chunks of this many vectors per side. The tolerance covers rounding error.
_CHUNK_ROWS = 512
_BOUND_TOLERANCE = 1e-3


class PrincipalAxes(NamedTuple):
    """An orthonormal ``basis`` by descending eigenvalue, and the dimension counts (``stops``) at which to test bounds."""

    basis: np.ndarray
    stops: list[int]


def link_similar_embeddings(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    tile_rows: int = 8192,
    sample_rows: int = 4096,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity, computed in double precision, is at least ``threshold``.

    Adds ``n_links``, the number of other rows linked directly; ``component_id``, the minimum ``vec_id`` in the
    connected component; and ``kept``, whether that is the row's own id. The axes are fitted on about
    ``sample_rows`` vectors, which affects runtime but never the result.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, and neither are
    vectors of different dimensions. Duplicate rows link to each other. A row with a null id is kept only if all ids
    in its component are null. Empty input gives empty output. Existing columns with the output names are replaced.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    vector = F.col("embedding")
    is_valid = is_finite_vector(vector) & F.exists(vector, lambda x: x != 0)
    packed_df = pack_columns(
        embeddings_df,
        id=F.col("vec_id").cast("long"),
        vector=vector,
        digest=F.when(is_valid, fingerprint(vector)),
    )
    labelled_df = lookup_join(
        packed_df,
        _assign_vector_components(packed_df, threshold, tile_rows, sample_rows),
        ["digest"],
        "left",
    )
    component_id = F.coalesce("least", "id")
    return unpack_columns(
        labelled_df,
        n_links=F.zeroifnull("n_links"),
        component_id=component_id,
        kept=F.equal_null("id", component_id),
    )


@self_contained
def _assign_vector_components(
    rows: DataFrame, threshold: float, tile_rows: int, sample_rows: int
) -> DataFrame:
    """Return ``n_links`` and the component's minimum id (``least``) for the ``digest`` of each valid vector."""
    by_digest = rows.filter(F.isnotnull("digest")).groupBy("digest")
    by_digest = by_digest.agg(
        F.first("vector").alias("vector"),
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
    )
    distinct_df = materialize(
        by_digest.withColumns(
            {"node": F.monotonically_increasing_id(), "width": F.size("vector")}
        )
    )
    axes = share(rows.sparkSession, _fit_axes(distinct_df, threshold, sample_rows))
    matches_df = materialize(
        _compare_tile_pairs(
            _assign_tiles(distinct_df, axes, tile_rows), axes, threshold
        )
    )
    link_counts_df = materialize(
        matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    )
    nodes_df = with_component_min(
        distinct_df.drop("vector"),
        connected_components(matches_df.select("node", "root")),
        "id",
    )
    n_links = F.zeroifnull("links") + F.col("copies") - 1
    return lookup_join(nodes_df, link_counts_df, ["node"], "left").select(
        "digest", "least", n_links.alias("n_links")
    )


def _fit_axes(
    distinct_df: DataFrame, threshold: float, sample_rows: int
) -> dict[int, PrincipalAxes]:
    """Fit principal axes for each vector dimension that has enough sampled vectors."""
    sample_modulus = distinct_df.count() // sample_rows + 1
    sample = (
        distinct_df.filter(F.pmod("digest.low", F.lit(sample_modulus)) == 0)
        .select("vector")
        .toArrow()["vector"]
    )
    return {
        matrix.shape[1]: compute_principal_axes(_l2_normalize(matrix), threshold)
        for _, matrix in _group_by_dimension(sample.combine_chunks())
        if len(matrix) >= matrix.shape[1]
    }


def compute_principal_axes(unit_vectors: np.ndarray, threshold: float) -> PrincipalAxes:
    """Compute the principal axes and the stops at which bounds are tested.

    The first stop is where the residual energy becomes too small for an unrelated pair to reach the threshold.
    """
    eigenvalues, basis = np.linalg.eigh(
        unit_vectors.T @ unit_vectors / len(unit_vectors)
    )
    dim = len(eigenvalues)
    first_stop = min(
        int(np.searchsorted(np.cumsum(eigenvalues[::-1]), 1 - threshold / 2)) + 1, dim
    )
    return PrincipalAxes(
        np.ascontiguousarray(basis[:, ::-1]),
        sorted({first_stop, (first_stop + dim) // 2, dim}),
    )


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, _as_matrix(vectors.take(indices))


def _as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors into a float64 matrix, scaling each by a power of two so squares cannot overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project_onto_axes(
    matrix: np.ndarray, axes_by_dim: dict[int, PrincipalAxes]
) -> tuple[np.ndarray, list[int]]:
    """Return unit vectors in principal coordinates and their stops. Dimensions without axes are only normalized."""
    axes = axes_by_dim.get(matrix.shape[1])
    return (
        (_l2_normalize(matrix) @ axes.basis, axes.stops)
        if axes
        else (_l2_normalize(matrix), [matrix.shape[1]])
    )


def _assign_tiles(distinct_df: DataFrame, axes: Broadcast, tile_rows: int) -> DataFrame:
    @F.arrow_udf("double")
    def first_coordinate(vectors: pa.Array) -> pa.Array:
        coordinates = np.zeros(len(vectors))
        for indices, matrix in _group_by_dimension(vectors):
            coordinates[indices] = _project_onto_axes(matrix, axes.value)[0][:, 0]
        return pa.array(coordinates)

    projected_df = distinct_df.select(
        "node", "copies", "width", "vector", first_coordinate("vector").alias("lead")
    )
    numbered_df = add_row_numbers(projected_df, ["width"], ["lead", "node"], "number")
    return numbered_df.withColumn(
        "tile", F.floor((F.col("number") - 1) / tile_rows)
    ).drop("number")


def _compare_tile_pairs(
    tiled_df: DataFrame, axes: Broadcast, threshold: float
) -> DataFrame:
    """Compare each tile with itself and every earlier tile close enough to contain a match."""
    ranges_df = materialize(
        tiled_df.groupBy("width", "tile").agg(
            F.min("lead").alias("low"), F.max("lead").alias("high")
        )
    )
    pairs_df = ranges_df.select("width", "low", F.col("tile").alias("later"))
    pairs_df = pairs_df.withColumn("earlier", F.explode(F.sequence(F.lit(0), "later")))
    pairs_df = pairs_df.join(
        ranges_df.select("width", "high", F.col("tile").alias("earlier")),
        ["width", "earlier"],
    )
    pair_keys = ["width", "earlier", "later"]
    max_distance = math.sqrt(2 - 2 * threshold) + _BOUND_TOLERANCE
    pairs_df = pairs_df.filter(F.col("low") - F.col("high") <= max_distance).select(
        *pair_keys
    )
    earlier_tiles, later_tiles = (
        lookup_join(
            tiled_df,
            materialize(pairs_df.withColumn("tile", F.col(side))),
            ["width", "tile"],
        )
        .select(
            *(
                F.col(name).alias(name)
                for name in (*pair_keys, "node", "copies", "vector")
            )
        )
        .groupBy(*pair_keys)
        for side in ("earlier", "later")
    )

    def compare_pair(
        key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table
    ) -> pa.Table:
        return compare_tiles(
            left, None if key[1] == key[2] else right, axes.value, threshold
        )

    return earlier_tiles.cogroup(later_tiles).applyInArrow(
        compare_pair, "node long, root long, links long"
    )


def compare_tiles(
    left: pa.Table,
    right: pa.Table | None,
    axes_by_dim: dict[int, PrincipalAxes],
    threshold: float,
) -> pa.Table:
    """Return each linked ``node`` with its link count (``links``) and component ``root``.

    Compares the two tiles, or ``left`` with itself if ``right`` is ``None``.
    """
    combined = (
        left
        if right is None
        else pa.concat_tables([left, right], promote_options="default")
    )
    vectors = _as_matrix(combined["vector"])
    copies = combined["copies"].to_numpy()
    nodes = combined["node"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    blocks = _split_coordinate_blocks(*_project_onto_axes(vectors, axes_by_dim))
    link_counts = np.zeros(len(combined), np.int64)
    roots = np.arange(len(combined))
    for rows, columns in product(
        _chunk_indices(0, len(left)),
        _chunk_indices(0 if right is None else len(left), len(combined)),
    ):
        if columns[-1] <= rows[0]:
            continue
        rows, columns = _prune_by_upper_bound(
            blocks, rows, columns, threshold - _BOUND_TOLERANCE
        )
        similarities = (
            vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
        )
        is_linked = (similarities >= threshold) & (rows[:, None] < columns)
        link_counts[rows] += is_linked @ copies[columns]
        link_counts[columns] += copies[rows] @ is_linked
        row_indices, column_indices = np.nonzero(is_linked)
        _union_components(roots, rows[row_indices], columns[column_indices])
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _chunk_indices(start: int, end: int) -> list[np.ndarray]:
    return [
        np.arange(offset, min(offset + _CHUNK_ROWS, end))
        for offset in range(start, end, _CHUNK_ROWS)
    ]


def _split_coordinate_blocks(
    projected: np.ndarray, stops: list[int]
) -> list[np.ndarray]:
    """Split the coordinates into blocks at ``stops``, appending the residual norm to each block as its last column."""
    return [
        np.column_stack(
            [projected[:, start:stop], np.linalg.norm(projected[:, stop:], axis=1)]
        ).astype(np.float32)
        for start, stop in zip([0, *stops], stops)
    ]


def _prune_by_upper_bound(
    blocks: list[np.ndarray],
    rows: np.ndarray,
    columns: np.ndarray,
    min_similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and columns that have a candidate whose upper bound stays at or above ``min_similarity``."""
    partial_dots = None
    for block in blocks:
        bounds = block[rows] @ block[columns].T
        if partial_dots is not None:
            bounds += partial_dots
        row_mask = bounds.max(axis=1, initial=-1) >= min_similarity
        bounds = bounds[row_mask]
        column_mask = bounds.max(axis=0, initial=-1) >= min_similarity
        rows = rows[row_mask]
        columns = columns[column_mask]
        if not len(rows):
            break
        partial_dots = bounds[:, column_mask] - np.outer(
            block[rows, -1], block[columns, -1]
        )
    return rows, columns


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's components in place, compressing paths so every node points to its component's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
