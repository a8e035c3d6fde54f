"""Incremental maintenance of per-group totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def adjust_totals(
    totals: DataFrame,
    added: DataFrame,
    removed: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
) -> DataFrame:
    """Return ``totals`` plus ``added`` minus ``removed`` for every measure column, dropping groups left empty."""
    measures = [name for name in totals.columns if name not in group_cols]
    negated = removed.withColumns({name: -F.col(name) for name in measures})
    combined = totals.unionByName(added).unionByName(negated)
    return (
        combined.groupBy(*group_cols)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .filter(F.col(count_col) > 0)
    )
