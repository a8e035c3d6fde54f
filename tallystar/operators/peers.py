"""Comparison of each amount with its peer group's mean.

The means are aggregated and joined back because a window would buffer an entire group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.numbers import safe_divide
from tallystar.operators.joins import lookup_join
from tallystar.schema import SALARY, SALARY_DIFFERENCE
from tallystar.sources.scratch import materialize


def compute_group_means(
    df: DataFrame, group_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """Compute and materialize each group's ``exact_mean``. Rows with a null in ``group_cols`` are excluded."""
    means = (
        df.dropna(subset=list(group_cols))
        .groupBy(*group_cols)
        .agg(safe_divide(F.sum(amount_col), F.count(amount_col)).alias("exact_mean"))
    )
    return materialize(
        means.withColumn("peer_average", F.col("exact_mean").cast(SALARY))
    )


def compare_with_peers(
    df: DataFrame,
    group_cols: Sequence[str],
    amount_col: str,
    means: DataFrame | None = None,
) -> DataFrame:
    """Add ``peer_average`` and ``peer_difference``, each rounded once from the group's exact mean.

    ``means`` can be the result of ``compute_group_means`` on another DataFrame. Unmatched rows get nulls.
    """
    joined = lookup_join(
        df,
        compute_group_means(df, group_cols, amount_col) if means is None else means,
        group_cols,
        "left",
    )
    difference = (F.col(amount_col) - F.col("exact_mean")).cast(SALARY_DIFFERENCE)
    return joined.withColumn("peer_difference", difference).drop("exact_mean")
