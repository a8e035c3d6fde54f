"""Aggregations over the single-choice questions. Null and 'NA' each count as a distinct answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.numbers import percent, rounded_mean
from tallystar.jobs import job
from tallystar.operators.joins import with_group_aggregates
from tallystar.operators.ranking import with_percentile
from tallystar.schema import (
    CHOICE_COLUMNS,
    COUNTRY,
    DEVELOPER_TYPE,
    EMPLOYMENT,
    PERCENT,
)
from tallystar.sources.scratch import materialize
from tallystar.star import read_star


@job
def pay_position_by_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean salary percentile of the respondents who gave each answer.

    Percentiles are computed per country to avoid bias towards answers common in high-income countries.
    """
    star = read_star(spark, data_dir)
    percentiles_df = with_percentile(
        star.salaries_in(COUNTRY), ["country_id"], "salary"
    )
    average = rounded_mean(F.sum("percentile"), F.count("*"), PERCENT)
    return (
        star.named(percentiles_df, EMPLOYMENT, how="left")
        .unpivot(
            "percentile", [EMPLOYMENT.label, *CHOICE_COLUMNS], "attribute", "answer"
        )
        .groupBy("attribute", "answer")
        .agg(F.count("*").alias("respondents"), average.alias("average_percentile"))
    )


@job
def answer_shares_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of respondents who gave each answer, per country and question."""
    star = read_star(spark, data_dir)
    counts_df = (
        star.named(star.facts, EMPLOYMENT, DEVELOPER_TYPE, how="left")
        .unpivot(
            "country_id",
            [EMPLOYMENT.label, DEVELOPER_TYPE.label, *CHOICE_COLUMNS],
            "attribute",
            "answer",
        )
        .groupBy("country_id", "attribute", "answer")
        .agg(F.count("*").alias("respondents"))
    )
    totals_df = with_group_aggregates(
        materialize(counts_df), ["country_id", "attribute"], asked=F.sum("respondents")
    )
    share = percent(F.col("respondents"), F.col("asked")).alias("share_percent")
    return star.named(totals_df, COUNTRY).select(
        "country", "attribute", "answer", "respondents", share
    )
