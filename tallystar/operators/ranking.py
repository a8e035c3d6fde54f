"""Exact ranks, percentiles and quantiles within groups of any size.

A window sorts an entire group in one task. To avoid that, values are assigned to narrow logarithmic buckets.
Cumulative row counts give each bucket's offset within its group, and each bucket is then sorted
independently, with equal values aggregated into one row.

Values must be finite numbers. Rows with a null value are excluded; a null grouping key forms its own group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallystar.functions.numbers import ceil_div, percent
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import materialize

# Buckets are 0.4% wide, so a group of 64-bit values has at most 23,000 buckets.
BUCKETS_PER_LOG_UNIT = 256

# Maps a group size to the 1-based position to select from its values in ascending order.
Position = Callable[[Column], Column]


def _log_bucket(value_col: str) -> Column:
    value = F.col(value_col).cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)


def _cumulative_window(
    group_cols: Sequence[str], order_col: Column | str
) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _compute_bucket_stats(
    bucketed: DataFrame,
    group_cols: Sequence[str],
    weight: Column,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Return the row count and offset of each bucket in each group, along with the group's size and ``sums``."""
    bucket_counts = bucketed.groupBy(*group_cols, "_range").agg(
        F.sum(weight).alias("_inside"),
        *(F.sum(expr).alias(name) for name, expr in sums.items()),
    )
    group_window = Window.partitionBy(*group_cols)
    return bucket_counts.withColumns(
        {
            "_before": F.sum("_inside").over(_cumulative_window(group_cols, "_range"))
            - F.col("_inside"),
            "group_size": F.sum("_inside").over(group_window),
            **{name: F.sum(name).over(group_window) for name in sums},
        }
    )


def value_positions(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: Column | int = 1
) -> DataFrame:
    """Return one row per group and distinct value, with the row counts ``below``, ``ties`` and ``group_size``.

    Rows with weight 0 get a position but do not contribute to the counts.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.sum(F.lit(weight)).alias("ties"))
        .withColumn("_range", _log_bucket(value_col))
    )
    # Each bucket starts with a null-valued sentinel row that carries the row count of all preceding buckets.
    sentinels = _compute_bucket_stats(
        value_counts, group_cols, F.col("ties"), {}
    ).select(*group_cols, "_range", F.col("_before").alias("ties"), "group_size")
    bucket_window = _cumulative_window(
        [*group_cols, "_range"], F.asc_nulls_first(value_col)
    )
    return (
        value_counts.unionByName(sentinels, allowMissingColumns=True)
        .select(
            *group_cols,
            value_col,
            (F.sum("ties").over(bucket_window) - F.col("ties")).alias("below"),
            "ties",
            F.first("group_size").over(bucket_window).alias("group_size"),
        )
        .filter(F.col(value_col).isNotNull())
    )


def percentile_table(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str = "percentile",
) -> DataFrame:
    """Materialize each distinct value's ``PERCENT_RANK`` times 100, rounded to two decimals from the exact fraction."""
    percentile = percent(F.col("below"), F.greatest(F.col("group_size") - 1, F.lit(1)))
    return materialize(
        value_positions(df, group_cols, value_col).select(
            *group_cols, value_col, percentile.alias(output_col)
        )
    )


def rank_table(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """Materialize each distinct value's ``RANK``. Ties share a rank and leave a gap."""
    preceding = (
        F.col("group_size") - F.col("below") - F.col("ties")
        if descending
        else F.col("below")
    )
    return materialize(
        value_positions(df, group_cols, value_col).select(
            *group_cols, value_col, (preceding + 1).alias(output_col)
        )
    )


def with_percentile(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str = "percentile",
) -> DataFrame:
    """Add each row's percentile within its group."""
    return lookup_join(
        df,
        percentile_table(df, group_cols, value_col, output_col),
        [*group_cols, value_col],
        nulls_match=True,
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """Add each row's rank within its group."""
    return lookup_join(
        df,
        rank_table(df, group_cols, value_col, output_col, descending),
        [*group_cols, value_col],
        nulls_match=True,
    )


def quantile_position(percentage: int) -> Position:
    """Return the position function for a percentile, using the nearest-rank method (no interpolation)."""
    return lambda size: F.greatest(ceil_div(size * percentage, 100), F.lit(1))


def values_at_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
    sums: Mapping[str, Column] | None = None,
    min_size: int = 1,
) -> DataFrame:
    """Return ``group_size``, the values at ``positions`` and any ``sums`` per group of at least ``min_size`` rows.

    The first pass counts rows per bucket. The second shuffles only the few buckets containing a requested position.
    """
    sums = sums or {}
    targets = {
        name: position(F.col("group_size")) for name, position in positions.items()
    }
    bucketed = df.filter(F.col(value_col).isNotNull()).withColumn(
        "_range", _log_bucket(value_col)
    )
    contains_target = F.exists(
        F.array(*targets.values()),
        lambda pos: (pos - F.col("_before")).between(1, F.col("_inside")),
    )
    buckets = _compute_bucket_stats(bucketed, group_cols, F.lit(1), sums)
    target_buckets = materialize(
        buckets.filter((F.col("group_size") >= min_size) & contains_target).drop(
            "_inside"
        )
    )
    group_level_cols = [*group_cols, "group_size", *sums]
    cumulative_count = F.col("_before") + F.sum("count").over(
        _cumulative_window([*group_cols, "_range"], value_col)
    )
    return (
        lookup_join(
            bucketed.select(*group_cols, "_range", value_col),
            target_buckets,
            [*group_cols, "_range"],
            nulls_match=True,
        )
        .groupBy(*group_level_cols, "_range", "_before", value_col)
        .count()
        .withColumn("_reached", cumulative_count)
        .groupBy(*group_level_cols)
        .agg(
            *(
                F.min(F.when(F.col("_reached") >= pos, F.col(value_col))).alias(name)
                for name, pos in targets.items()
            )
        )
    )
