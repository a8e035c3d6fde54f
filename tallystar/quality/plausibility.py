"""Outlier scoring to prioritize likely joke responses for manual review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.analytics.salaries import experience_band
from tallystar.functions.conditions import first_matching_name
from tallystar.functions.lists import list_items
from tallystar.jobs import job
from tallystar.operators.joins import lookup_join
from tallystar.operators.ranking import (
    quantile_position,
    value_positions,
    values_at_positions,
)
from tallystar.parallel import map_concurrently
from tallystar.schema import USED, WANTED
from tallystar.sources.scratch import materialize
from tallystar.star import read_star

# Columns that define the peer group for each measure.
PEER_COLUMNS_BY_MEASURE = {
    "experience": ["age"],
    "salary": ["experience_band"],
    "breadth": ["experience_band"],
}
# Log-scale salary buckets about 10% wide keep the lookup tables small regardless of the fact table's size.
SALARY_BUCKETS_PER_LOG_UNIT = 10
# Countries with fewer salaries than this fall back to the median of the other countries' medians.
MIN_SALARIES = 5


def _salary_bucket() -> Column:
    salary = F.col("converted_comp_yearly")
    return F.floor(
        F.signum(salary) * F.log1p(F.abs(salary)) * SALARY_BUCKETS_PER_LOG_UNIT
    )


def _compute_measures(facts: DataFrame) -> DataFrame:
    bucketed = facts.withColumn("step", _salary_bucket())
    medians = materialize(
        values_at_positions(
            bucketed,
            ["country_id"],
            "step",
            {"usual": quantile_position(50)},
            min_size=MIN_SALARIES,
        )
    )
    median_bucket = F.coalesce(
        "usual", medians.agg(F.floor(F.median("usual"))).scalar(), F.lit(0)
    )
    return lookup_join(bucketed, medians, ["country_id"], "left").select(
        "response_id",
        "age",
        experience_band(F.col("years_of_experience")).alias("experience_band"),
        F.floor("years_of_experience").alias("experience"),
        (F.col("step") - median_bucket).alias("salary"),
        F.nullifzero(
            F.greatest(F.size(list_items(USED)), F.size(list_items(WANTED)))
        ).alias("breadth"),
    )


def _compute_surprisal(measures_df: DataFrame, measure: str) -> DataFrame:
    """Compute each value's surprisal: -log10 of its two-sided empirical tail probability in its peer group."""
    peer_cols = PEER_COLUMNS_BY_MEASURE[measure]
    group_size = F.col("group_size")
    count_below = F.col("below")
    tail_count = F.least(count_below + F.col("ties"), group_size - count_below)
    surprisal = F.greatest(F.log10(group_size / (2 * tail_count)), F.lit(0.0))
    return materialize(
        value_positions(measures_df, peer_cols, measure).select(
            *peer_cols, measure, surprisal.alias("surprise")
        )
    )


@job
def score_implausible_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how unusual each response's experience, salary and technology count are within its peer groups.

    Experience is compared within the age group. The salary's deviation from its country median and the length
    of the longer technology list are compared within the experience band. A surprisal of 3 means that one peer
    in a thousand is at least as extreme; missing answers score 0. ``score`` is the sum of the three surprisals
    and ``main_reason`` is the measure with the largest one.
    """
    measures_df = materialize(_compute_measures(read_star(spark, data_dir).facts))
    surprisal_dfs = map_concurrently(
        spark,
        lambda measure: _compute_surprisal(measures_df, measure),
        PEER_COLUMNS_BY_MEASURE,
    )
    score_cols = {measure: f"{measure}_surprise" for measure in PEER_COLUMNS_BY_MEASURE}
    scored_df = measures_df
    for (measure, peer_cols), surprisal_df in zip(
        PEER_COLUMNS_BY_MEASURE.items(), surprisal_dfs
    ):
        lookup_df = surprisal_df.withColumnRenamed("surprise", score_cols[measure])
        scored_df = lookup_join(
            scored_df, lookup_df, [*peer_cols, measure], "left", nulls_match=True
        )
    max_score = F.nullifzero(F.greatest(*score_cols.values()))
    return scored_df.fillna(0.0, list(score_cols.values())).select(
        "response_id",
        sum(F.col(column) for column in score_cols.values()).alias("score"),
        first_matching_name(
            {measure: F.col(name) == max_score for measure, name in score_cols.items()}
        ).alias("main_reason"),
        *score_cols.values(),
    )
