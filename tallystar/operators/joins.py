"""Joins that stay parallel when join keys are skewed.

The join strategy is always chosen from a measured size. "File-backed" DataFrames are those read directly from
files or returned by ``materialize``, the only cases in which Spark knows their size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.sources.scratch import materialize
from tallystar.sources.sizes import decoded_bytes, file_bytes

# Maximum decoded size for broadcasting a table or processing it in one task. The session config overrides it.
SMALL_TABLE_SETTING = "spark.tallystar.smallTableBytes"
SMALL_TABLE_BYTES = 32 * 2**20

# Fraction of rows sampled to detect hot keys. Missing one affects performance, not correctness.
HOT_KEY_SAMPLE_FRACTION = 0.01
SALT_BUCKETS_PER_TASK = 4


def is_small(df: DataFrame, copies: float = 1) -> bool:
    """Return whether one task can hold ``copies`` (may be fractional) decoded copies of a file-backed DataFrame."""
    max_bytes = (
        int(df.sparkSession.conf.get(SMALL_TABLE_SETTING, str(SMALL_TABLE_BYTES)))
        / copies
    )
    return file_bytes(df) <= max_bytes and decoded_bytes(df) <= max_bytes


def is_empty(df: DataFrame) -> bool:
    """Return whether a file-backed DataFrame is empty. Triggers no Spark job for a materialized table."""
    return decoded_bytes(df) == 0


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a file-backed DataFrame if it is small. Otherwise hint a sort-merge join and leave skew to AQE."""
    return F.broadcast(df) if is_small(df) else df.hint("merge")


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a file-backed DataFrame to one partition if it is small, so grouping or numbering needs no shuffle."""
    return df.coalesce(1) if is_small(df) else df


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a file-backed lookup table with one or a few rows per key.

    ``how`` must be inner or a left join type. A small lookup table is broadcast to avoid a shuffle. Otherwise
    hot keys are salted, and their lookup rows are replicated to every salt bucket.
    """
    if is_small(lookup_df):
        return join_on(rows, F.broadcast(lookup_df), on, how, nulls_match)
    return SaltedRows(rows, on).join(lookup_df, how, nulls_match)


class SaltedRows:
    """The skewed side of a salted join. Each hot key gets salt buckets in proportion to its share of the rows."""

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self._on = list(on)
        self._hot_keys = F.broadcast(_hot_keys(rows, on))
        self._dealt = self._with_lane(
            rows, lambda num_buckets: F.spark_partition_id() % num_buckets
        )

    def join(
        self, lookup_df: DataFrame, how: str = "inner", nulls_match: bool = False
    ) -> DataFrame:
        replicated = self._with_lane(
            lookup_df,
            lambda num_buckets: F.explode(F.sequence(F.lit(0), num_buckets - 1)),
        )
        # A hash join avoids a sort. Without a hint, Spark might broadcast a side whose size it underestimates.
        strategy = (
            "shuffle_hash"
            if is_small(lookup_df, copies=1 / get_shuffle_partitions(lookup_df))
            else "merge"
        )
        return join_on(
            self._dealt,
            replicated.hint(strategy),
            [*self._on, "_lane"],
            how,
            nulls_match,
        ).drop("_lane")

    @contextmanager
    def shuffled_once(self) -> Iterator[SaltedRows]:
        """Repartition and cache the salted rows for all joins in the block. Lost partitions are recomputed."""
        self._dealt = self._dealt.repartition(
            get_shuffle_partitions(self._dealt), *self._on, "_lane"
        ).persist()
        try:
            self._dealt.count()
            yield self
        finally:
            self._dealt.unpersist()

    def _with_lane(
        self, df: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        with_bucket_counts = join_on(
            df, self._hot_keys, self._on, "left", nulls_match=True
        )
        return with_bucket_counts.withColumn(
            "_lane", salt_fn(F.coalesce("_lanes", F.lit(1)))
        ).drop("_lanes")


def _hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return bucket counts for keys that need multiple salt buckets. There are fewer such keys than total buckets."""
    total_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(rows)
    sample = rows.select(*on).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    counts = materialize(sample.groupBy(*on).agg(F.count("*").alias("_rows")))
    num_buckets = F.ceil(
        F.col("_rows") * total_buckets / counts.agg(F.sum("_rows")).scalar()
    ).cast("int")
    return materialize(
        counts.select(*on, num_buckets.alias("_lanes")).filter(F.col("_lanes") > 1)
    )


def join_on(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Equi-join two DataFrames, keeping the left side's join keys. ``nulls_match`` makes the join null-safe."""
    if not nulls_match:
        return left.join(right, list(on), how)
    right_keys = {key: f"_right_{key}" for key in on}
    conditions = [
        F.equal_null(left_key, right_key) for left_key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to a file-backed DataFrame, using a window if it is small and a join otherwise."""
    if is_small(df):
        window = Window.partitionBy(*group_cols)
        return df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
    aggregated = df.groupBy(*group_cols).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return lookup_join(df, materialize(aggregated), group_cols, nulls_match=True)
