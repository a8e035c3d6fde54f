"""Ridge regression over an arbitrary number of token features.

The sparse normal equations are aggregated in one pass and solved with the preconditioned conjugate gradient
method. The solver runs on DataFrames, or on NumPy arrays for small systems; the choice only affects run time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.operators.joins import is_small, lookup_join
from tallystar.parallel import map_concurrently
from tallystar.sources.scratch import materialize, self_contained

# Convergence threshold for the diagonally scaled residual norm, relative to its initial value.
TOLERANCE = 1e-12
MAX_STEPS = 10_000


class NotConvergedError(ArithmeticError):
    """Raised when an iterative solver fails to converge, so its result must not be used."""


@self_contained
def fit_ridge(rows: DataFrame, penalty: float) -> DataFrame:
    """Fit one coefficient (``effect``) per ``token`` by weighted least squares with L2 regularization ``penalty``.

    Each input row must have distinct ``tokens``, a centred ``label`` and an integer ``weight``. No intercept is fitted.
    """
    by_token = rows.select(
        "label", "weight", F.explode_outer("tokens").alias("token")
    ).groupBy("token")
    diagonal = F.sum("weight") + F.lit(penalty)
    target = F.sum(F.col("label") * F.col("weight"))
    term_stats = by_token.agg(
        F.xxhash64("token").alias("term"),
        diagonal.alias("diagonal"),
        target.alias("target"),
    )
    hashed_df = rows.select(
        "weight", F.transform("tokens", lambda token: F.xxhash64(token)).alias("terms")
    )
    pairs = hashed_df.withColumn("term", F.explode_outer("terms")).withColumn(
        "other", F.explode_outer("terms")
    )
    cooccurrences = (
        pairs.filter(F.col("term") < F.col("other"))
        .groupBy("term", "other")
        .agg(F.sum("weight").alias("weight"))
    )
    terms, cooccurrences = map_concurrently(
        rows.sparkSession, materialize, [term_stats, cooccurrences]
    )
    system = (
        _InMemorySystem
        if is_small(terms) and is_small(cooccurrences)
        else _DistributedSystem
    )(terms.drop("token"), cooccurrences)
    _solve(system)
    return lookup_join(terms, system.solution(), ["term"]).select("token", "effect")


def _solve(system: _InMemorySystem | _DistributedSystem) -> None:
    """Run conjugate gradient in place. Both backends expose named vectors (arrays or columns), so they share it."""
    v = system.vectors
    system.update(
        effect=v["target"] * 0,
        residual=v["target"],
        direction=v["target"] / v["diagonal"],
    )
    error = initial_error = system.total(v["residual"] ** 2 / v["diagonal"])
    for _ in range(MAX_STEPS):
        if error <= initial_error * TOLERANCE**2:
            return
        system.multiply_direction()
        step_size = error / system.total(v["direction"] * v["product"])
        system.update(
            effect=v["effect"] + step_size * v["direction"],
            residual=v["residual"] - step_size * v["product"],
        )
        error, previous_error = system.total(v["residual"] ** 2 / v["diagonal"]), error
        system.update(
            direction=v["residual"] / v["diagonal"]
            + error / previous_error * v["direction"]
        )
    raise NotConvergedError(f"The regression did not converge in {MAX_STEPS} steps")


class _InMemorySystem:
    """NumPy backend. Inputs are sorted to fix the summation order, making results bitwise reproducible."""

    def __init__(self, terms: DataFrame, cooccurrences: DataFrame):
        self._spark = terms.sparkSession
        table, pairs = terms.toArrow().sort_by("term"), cooccurrences.toArrow()
        self.vectors = {name: table[name].to_numpy() for name in table.column_names}
        pairs = pairs.sort_by([("term", "ascending"), ("other", "ascending")])
        self._ends = [
            np.searchsorted(self.vectors["term"], pairs[name].to_numpy())
            for name in ("term", "other")
        ]
        self._weights = pairs["weight"].to_numpy().astype(float)

    def update(self, **vectors: np.ndarray) -> None:
        self.vectors.update(vectors)

    def total(self, vector: np.ndarray) -> float:
        return float(vector.sum())

    def multiply_direction(self) -> None:
        direction = self.vectors["direction"]
        product = self.vectors["diagonal"] * direction
        for row_idx, col_idx in (self._ends, self._ends[::-1]):
            product += np.bincount(
                row_idx, self._weights * direction[col_idx], len(direction)
            )
        self.update(product=product)

    def solution(self) -> DataFrame:
        return materialize(
            self._spark.createDataFrame(
                pa.table(self.vectors).select(["term", "effect"])
            )
        )


class _DistributedSystem:
    def __init__(self, terms: DataFrame, cooccurrences: DataFrame):
        self._state = terms
        self._matrix = cooccurrences.union(
            cooccurrences.select("other", "term", "weight")
        )
        names = ("diagonal", "target", "effect", "residual", "direction", "product")
        self.vectors = {name: F.col(name) for name in names}

    def update(self, **vectors: Column) -> None:
        self._state = self._state.withColumns(vectors)

    def total(self, vector: Column) -> float:
        return self._state.agg(F.zeroifnull(F.sum(vector))).first()[0]

    def multiply_direction(self) -> None:
        self._state = self._with_product(self._state)

    @self_contained
    def _with_product(self, state: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            self._matrix,
            state.select(F.col("term").alias("other"), "direction"),
            ["other"],
        )
        off_diagonal_sums = joined_df.groupBy("term").agg(
            F.sum(F.col("weight") * F.col("direction")).alias("others")
        )
        product = F.col("diagonal") * F.col("direction") + F.zeroifnull("others")
        return (
            state.join(off_diagonal_sums, "term", "left")
            .withColumn("product", product)
            .drop("others")
        )

    def solution(self) -> DataFrame:
        return materialize(self._state.select("term", "effect"))
