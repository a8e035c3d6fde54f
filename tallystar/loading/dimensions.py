"""Assign and look up surrogate keys for dimension members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.cleaning.responses import clean, unpivot_member_names
from tallystar.jobs import job
from tallystar.loading.setup import copy_star, create_empty_star
from tallystar.operators.numbering import add_row_numbers
from tallystar.schema import CURRENT_EXPORT, DIMENSIONS, Dimension
from tallystar.sources.scratch import scratch_scope
from tallystar.sources.store import TableStore
from tallystar.sources.tables import read_table
from tallystar.star import Star, read_star, stored_star

_MEMBER_KEY = ["dimension_name", "member_name"]


def build_new_members(
    star: Star, names: DataFrame, first_by: Sequence[str] = ()
) -> dict[Dimension, DataFrame]:
    """Return each dimension's new members from ``unpivot_member_names``, numbered after its max id in code-point order.

    ``first_by`` optionally names the column that orders multiple loads. Each member is then tagged with the first
    load it appears in, and gets the surrogate key it would get if the loads ran sequentially.
    """
    distinct_names = (
        names.filter(F.isnotnull("member_name"))
        .groupBy(*_MEMBER_KEY)
        .agg(F.count("*"), *(F.min(name).alias(name) for name in first_by))
        .select(*_MEMBER_KEY, *first_by)
    )
    new_names = distinct_names.join(star.all_members(), _MEMBER_KEY, "left_anti")
    numbered_df = add_row_numbers(
        new_names, ["dimension_name"], [*first_by, "member_name"], "number"
    )

    def assign_surrogate_keys(dimension: Dimension) -> DataFrame:
        max_id = (
            star.members(dimension)
            .agg(F.coalesce(F.max(dimension.key), F.lit(0)))
            .scalar()
        )
        return numbered_df.filter(F.col("dimension_name") == dimension.name).select(
            (max_id + F.col("number")).alias(dimension.key),
            F.col("member_name").alias(dimension.label),
            *first_by,
        )

    return {dimension: assign_surrogate_keys(dimension) for dimension in DIMENSIONS}


def add_members(
    store: TableStore, names: DataFrame, first_by: Sequence[str] = ()
) -> None:
    """Insert new members into the three dimensions in one transaction. Existing surrogate keys are unchanged."""
    with scratch_scope(), store.transaction() as txn:
        for dimension, members in build_new_members(
            stored_star(store), names, first_by
        ).items():
            txn.append(dimension.table, members)


@job
def build_dimensions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the three dimension tables from a raw export, including names from rows that a load would skip."""
    store = create_empty_star(spark, out)
    add_members(
        store, unpivot_member_names(read_table(spark, data_dir, CURRENT_EXPORT))
    )
    return stored_star(store).all_members().select(*_MEMBER_KEY, "member_id")


@job
def extend_dimensions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Add an export's new members to a copy of the given dimensions, and flag them with ``is_new``."""
    store = copy_star(spark, data_dir, out)
    existing_members = (
        stored_star(store)
        .all_members()
        .select(*_MEMBER_KEY, F.lit(False).alias("is_new"))
    )
    add_members(
        store, unpivot_member_names(read_table(spark, data_dir, CURRENT_EXPORT))
    )
    return (
        stored_star(store)
        .all_members()
        .join(existing_members, _MEMBER_KEY, "left")
        .fillna({"is_new": True})
    )


@job
def lookup_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw row's surrogate keys in the existing dimensions. Only the country is required."""
    labels = [dimension.label for dimension in DIMENSIONS]
    keyed_df = read_star(spark, data_dir).keyed(
        clean(read_table(spark, data_dir, CURRENT_EXPORT), labels, ["row_no"])
    )
    outcome = (
        F.when(F.isnull("country"), "missing_country")
        .when(F.isnull("country_id"), "unknown_country")
        .otherwise("resolved")
    )
    return keyed_df.select(
        "row_no", *(dimension.key for dimension in DIMENSIONS), outcome.alias("outcome")
    )
