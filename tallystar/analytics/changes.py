"""Preview the impact of the current export on the star schema without loading it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.cleaning.responses import get_latest_responses
from tallystar.functions.conditions import concat_matching_names
from tallystar.functions.numbers import percent
from tallystar.jobs import job
from tallystar.operators.items import explode_mentions, top_items
from tallystar.operators.joins import lookup_join
from tallystar.operators.ranking import value_positions
from tallystar.reports.standard import TOP_USED
from tallystar.schema import COUNTRY, CURRENT_EXPORT, RESPONSE_VALUE_COLUMNS, USED
from tallystar.sources.scratch import materialize
from tallystar.sources.tables import read_table
from tallystar.star import Star, read_star

_SNAPSHOTS = ("before", "after")


def _read_incoming_responses(
    spark: SparkSession, data_dir: str, *value_columns: str
) -> DataFrame:
    return get_latest_responses(
        read_table(spark, data_dir, CURRENT_EXPORT), value_columns
    ).drop("row_no")


@job
def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load: classify each response as insert, update or unchanged, and list its changed columns."""
    existing_df = (
        read_star(spark, data_dir)
        .responses()
        .select("response_id", F.struct(*RESPONSE_VALUE_COLUMNS).alias("old"))
    )
    is_matched = F.isnotnull("old")
    changed_columns = concat_matching_names(
        {
            name: ~F.col(name).eqNullSafe(F.col(f"old.{name}"))
            for name in RESPONSE_VALUE_COLUMNS
        }
    )
    cleared_count = sum(
        (F.isnull(name) & F.isnotnull(f"old.{name}")).cast("int")
        for name in RESPONSE_VALUE_COLUMNS
    )
    action = (
        F.when(~is_matched, "insert")
        .when(F.col("changed_columns") != "", "update")
        .otherwise("unchanged")
    )
    return (
        _read_incoming_responses(spark, data_dir, *RESPONSE_VALUE_COLUMNS)
        .join(existing_df, "response_id", "left")
        .withColumn(
            "changed_columns", F.when(is_matched, changed_columns).otherwise("")
        )
        .select(
            "response_id",
            action.alias("action"),
            "changed_columns",
            cleared_count.alias("cleared_values"),
        )
    )


def _count_mentions_before_and_after(star: Star, incoming_df: DataFrame) -> DataFrame:
    replaced_ids_df = incoming_df.select("response_id", F.lit(True).alias("replaced"))
    responses_df = (
        star.named(star.facts.join(replaced_ids_df, "response_id", "left"), COUNTRY)
        .select(
            "country",
            USED,
            F.lit(True).alias("before"),
            F.isnull("replaced").alias("after"),
        )
        .union(incoming_df.select("country", USED, F.lit(False), F.lit(True)))
    )
    return (
        explode_mentions(responses_df, USED, "technology")
        .groupBy("country", "technology")
        .agg(*(F.count_if(side).alias(f"count_{side}") for side in _SNAPSHOTS))
    )


def _select_rank_candidates(counts_df: DataFrame) -> DataFrame:
    before_df, after_df = (
        top_items(
            counts_df.filter(F.col(f"count_{side}") > 0),
            ["country"],
            "technology",
            f"count_{side}",
            TOP_USED,
        )
        for side in _SNAPSHOTS
    )
    return before_df.union(after_df).select(*counts_df.columns).distinct()


def _rank_among_candidates(side: str) -> Column:
    candidate_count = F.col(f"count_{side}")
    other_count = F.col(f"rival_{side}")
    ranks_higher = (other_count > candidate_count) | (
        (other_count == candidate_count) & (F.col("rival") < F.col("technology"))
    )
    return F.when(candidate_count > 0, F.count_if(ranks_higher) + 1).alias(
        f"rank_{side}"
    )


@job
def top_technology_changes_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pre- and post-load counts and ranks for technologies in a country's top five in either snapshot.

    Ranks beyond five are computed by counting the technologies that outrank each candidate (at most ten per
    country). This avoids sorting a country's long tail of free-text values in a single task.
    """
    incoming_df = materialize(
        _read_incoming_responses(spark, data_dir, "country", USED)
    )
    counts_df = materialize(
        _count_mentions_before_and_after(read_star(spark, data_dir), incoming_df)
    )
    other_counts_df = counts_df.toDF("country", "rival", "rival_before", "rival_after")
    return (
        lookup_join(
            other_counts_df,
            materialize(_select_rank_candidates(counts_df)),
            ["country"],
        )
        .groupBy(*counts_df.columns)
        .agg(*map(_rank_among_candidates, _SNAPSHOTS))
        .select(
            "country",
            "technology",
            "count_before",
            "rank_before",
            "count_after",
            "rank_after",
        )
    )


@job
def benchmark_new_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incoming salary, compute the percentage of existing salaries in its country that are lower."""
    star = read_star(spark, data_dir)
    incoming_df = _read_incoming_responses(
        spark, data_dir, "country", "converted_comp_yearly"
    )
    new_salaries_df = materialize(
        incoming_df.toDF("response_id", "country", "salary").dropna()
    )
    existing_df = star.named(star.salaries_in(), COUNTRY).select(
        "country", "salary", F.lit(1).alias("weight")
    )
    combined_df = existing_df.union(
        new_salaries_df.select("country", "salary", F.lit(0))
    )
    group_size = F.col("group_size")
    percentiles_df = value_positions(
        combined_df, ["country"], "salary", F.col("weight")
    ).select(
        "country",
        "salary",
        group_size.alias("stored_salaries"),
        F.when(group_size > 0, percent(F.col("below"), group_size)).alias("percentile"),
    )
    return lookup_join(
        new_salaries_df, materialize(percentiles_df), ["country", "salary"]
    ).select("response_id", *percentiles_df.columns)
