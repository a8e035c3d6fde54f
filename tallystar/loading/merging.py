"""Deduplicate dimension members whose names differ only in case, surrounding whitespace or Unicode form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.text import strip
from tallystar.jobs import job
from tallystar.loading.setup import recreate_star
from tallystar.operators.joins import lookup_join, with_group_aggregates
from tallystar.schema import DIMENSIONS, FACTS
from tallystar.sources.scratch import materialize, self_contained
from tallystar.sources.store import TableStore
from tallystar.star import Star, read_star, stored_star

_MEMBER_KEY = ["dimension_name", "member_id"]


def _normalize_name(col_name: str) -> Column:
    """Trim, lowercase and NFC-normalize a column. Uses a UDF because Spark has no built-in Unicode normalization."""

    @F.pandas_udf("string")
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFC", text.lower()), na_action="ignore"
        )

    return normalize_udf(strip(col_name))


def _add_fact_counts(members: DataFrame, star: Star, count_col: str) -> DataFrame:
    keys = [F.col(dimension.key).alias(dimension.name) for dimension in DIMENSIONS]
    counts = (
        star.facts.unpivot([], keys, *_MEMBER_KEY)
        .groupBy(*_MEMBER_KEY)
        .agg(F.count("*").alias(count_col))
    )
    return members.join(counts, _MEMBER_KEY, "left").fillna({count_col: 0})


def select_survivors(star: Star) -> DataFrame:
    """Return all members with the ``surviving_id`` for their normalized name, chosen by most facts, then lowest id."""
    members = _add_fact_counts(star.all_members(), star, "facts_before")
    members = materialize(
        members.withColumn("spelling", _normalize_name("member_name"))
    )
    survivor = F.min_by("member_id", F.struct(-F.col("facts_before"), "member_id"))
    return materialize(
        with_group_aggregates(
            members, ["dimension_name", "spelling"], surviving_id=survivor
        )
    )


def merge_duplicate_members(star: Star, survivor_mapping: DataFrame) -> Star:
    """Return a star with duplicate members removed and the facts' foreign keys remapped to the surviving members."""
    facts, tables = star.facts, {}
    is_survivor = F.col("member_id") == F.col("surviving_id")
    for dimension in DIMENSIONS:
        members = survivor_mapping.where(F.col("dimension_name") == dimension.name)
        key = F.col("member_id").alias(dimension.key)
        label = F.col("member_name").alias(dimension.label)
        tables[dimension.table.name] = members.where(is_survivor).select(key, label)
        joined_df = lookup_join(
            facts,
            members.where(~is_survivor).select(key, "surviving_id"),
            [dimension.key],
            "left",
        )
        facts = joined_df.withColumn(
            dimension.key, F.coalesce("surviving_id", dimension.key)
        ).select(*FACTS.columns)
    return Star(lambda table: tables.get(table.name, facts))


@job
@self_contained
def merge_dimension_members(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a copy of the star, merging members that differ only in case, surrounding whitespace or Unicode form."""
    star = read_star(spark, data_dir)
    store = TableStore(spark, out)
    survivor_mapping = select_survivors(star)
    recreate_star(store, merge_duplicate_members(star, survivor_mapping))
    report_df = _add_fact_counts(survivor_mapping, stored_star(store), "facts_after")
    return report_df.select(
        *_MEMBER_KEY, "member_name", "surviving_id", "facts_before", "facts_after"
    )
