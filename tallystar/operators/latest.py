"""Deduplication and upserts with last-write-wins semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.joins import broadcast_if_small, join_on
from tallystar.operators.top import top_rows


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``. The row is kept intact, including its nulls.

    Each task keeps only its latest row per key before the shuffle, so heavily duplicated keys stay cheap.
    """
    return top_rows(
        df, key_cols, [F.desc(name) for name in order_cols], 1, "_recency"
    ).drop("_recency")


def upsert(target: DataFrame, updates: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Upsert ``updates``, which must be unique on ``key_cols``, into ``target``. Key matching is null-safe.

    The target is not shuffled as long as the updated keys are small enough to broadcast.
    """
    unchanged = join_on(
        target,
        broadcast_if_small(updates.select(*key_cols)),
        key_cols,
        "left_anti",
        nulls_match=True,
    )
    return unchanged.unionByName(updates).select(*target.columns)
