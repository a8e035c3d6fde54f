"""Consecutive row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.operators.joins import is_small, lookup_join
from tallystar.sources.scratch import materialize


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1 in a total order. Large inputs are range-partitioned so groups can span tasks."""
    materialized = materialize(df)
    if is_small(materialized):
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_cols)
        )
        return materialized.coalesce(1).withColumn(output_col, row_number.cast("long"))
    sorted_df = materialized.repartitionByRange(
        *group_cols, *order_cols
    ).sortWithinPartitions(*group_cols, *order_cols)
    return materialize(
        _number_rows_by_chunk(sorted_df, group_cols, F.spark_partition_id(), output_col)
    )


def add_file_order_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Number records from 1 across files in file name order. Files must not be split across tasks."""
    return _number_rows_by_chunk(df, [], F.col("_metadata.file_name"), output_col)


def _number_rows_by_chunk(
    df: DataFrame, group_cols: Sequence[str], chunk_id: Column, output_col: str
) -> DataFrame:
    """Number rows within each chunk, offset by the preceding chunks' sizes. Each chunk is read in order by one task."""
    indexed = materialize(
        df.withColumns({"_piece": chunk_id, "_at": F.monotonically_increasing_id()})
    )
    chunk_stats = indexed.groupBy(*group_cols, "_piece").agg(
        F.count("*").alias("_size"), F.max("_at").alias("_last")
    )
    # This window processes only one row per chunk.
    offset = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_piece")
    ) - F.col("_last")
    offsets = materialize(
        chunk_stats.select(*group_cols, "_piece", offset.alias("_shift"))
    )
    with_offsets = lookup_join(
        indexed, offsets, [*group_cols, "_piece"], nulls_match=True
    )
    return with_offsets.select(
        *df.columns, (F.col("_at") + F.col("_shift")).alias(output_col)
    )
