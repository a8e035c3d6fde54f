"""Fixed-size quantile sketches and quantile bucketing without a sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# High enough to saturate a very large cluster, but low enough to merge the per-task sketches or matrices quickly.
MAX_SUMMARY_TASKS = 20_000

# The relative rank error of a quantile sketch is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1_000
# A grid holds 2^8 - 1 evenly spaced quantiles, so a binary search takes eight steps.
GRID_SEARCH_DEPTH = 8
GRID_SIZE = 2**GRID_SEARCH_DEPTH - 1


def coalesce_for_summary(df: DataFrame) -> DataFrame:
    """Cap the partition count, without a shuffle, for aggregations that return a large partial result per task."""
    return df.coalesce(MAX_SUMMARY_TASKS)


def approx_quantiles(value: Column | str, probabilities: Sequence[float]) -> Column:
    """Return an aggregate expression for the approximate quantiles at ``probabilities``, without interpolation."""
    probability_array = F.expr(
        f"array({', '.join(f'{probability!r}D' for probability in probabilities)})"
    )
    return F.percentile_approx(value, probability_array, RANK_ACCURACY)


def quantile_grid(value: Column | str) -> Column:
    return approx_quantiles(value, [(i + 0.5) / GRID_SIZE for i in range(GRID_SIZE)])


def with_grid_index(
    df: DataFrame, value: str, grid_col: str, output_col: str
) -> DataFrame:
    """Add the number of points in each row's grid that are below its value, using binary search."""
    df = df.withColumn(output_col, F.lit(0))
    index = F.col(output_col)
    for power in reversed(range(GRID_SEARCH_DEPTH)):
        probe = index + 2**power
        df = df.withColumn(
            output_col,
            F.when(F.element_at(grid_col, probe) < F.col(value), probe).otherwise(
                index
            ),
        )
    return df
