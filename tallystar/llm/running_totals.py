"""Prefix sums within groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.operators.joins import get_shuffle_partitions


def with_running_total(
    df: DataFrame,
    group_col: str,
    value: Column,
    output_col: str,
    stratum: Column | None = None,
) -> DataFrame:
    """Add the inclusive running total of ``value`` within each group. ``group_col`` must not contain nulls.

    Each group is ordered by ``stratum`` and then by the ``draw`` column, a 64-bit hash. The leading bits of the hash
    split the group into buckets, whose number scales with the shuffle partition count, so only the per-bucket totals
    are processed in a single task. The result does not depend on the number of buckets.
    """
    bucket = F.shiftright("draw", 64 - get_shuffle_partitions(df).bit_length())
    bucketed = df.withColumns(
        {"_stratum": F.lit(0) if stratum is None else stratum, "_lane": bucket}
    )
    bucket_keys = [group_col, "_stratum", "_lane"]
    preceding_total = F.sum("_total").over(
        Window.partitionBy(group_col).orderBy("_stratum", "_lane")
    ) - F.col("_total")
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum(value).alias("_total"))
        .select(*bucket_keys, preceding_total.alias("_start"))
    )
    window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = bucketed.join(offsets.hint("merge"), bucket_keys).withColumn(
        output_col, F.col("_start") + F.sum(value).over(window)
    )
    return totals.select(*df.columns, output_col)
