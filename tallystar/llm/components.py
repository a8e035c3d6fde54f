"""Label rows with their union-find root or the minimum value in their connected component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import materialize


def with_root(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``. A node missing from the materialized ``roots_df`` is its own root."""
    return lookup_join(df, roots_df, ["node"], "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def with_component_min(df: DataFrame, roots_df: DataFrame, value_col: str) -> DataFrame:
    """Add ``least``, the minimum of ``value_col`` in each row's component. Expects one row per ``node``."""
    members_df = materialize(roots_df.union(roots_df.select("root", "root").distinct()))
    component_min_df = (
        lookup_join(df, members_df, ["node"])
        .groupBy("root")
        .agg(F.min(value_col).alias("least"))
    )
    labels_df = materialize(
        lookup_join(members_df, materialize(component_min_df), ["root"]).drop("root")
    )
    return lookup_join(df, labels_df, ["node"], "left").withColumn(
        "least", F.coalesce("least", value_col)
    )
