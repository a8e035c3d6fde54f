"""Variants of the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.lists import distinct_items, list_items
from tallystar.jobs import job
from tallystar.operators.items import count_pairs, top_items
from tallystar.operators.joins import lookup_join
from tallystar.operators.peers import compare_with_peers, compute_group_means
from tallystar.operators.ranking import percentile_table, rank_table
from tallystar.parallel import run_concurrently
from tallystar.reports.standard import PEER_KEYS, TOP_WANTED, most_used
from tallystar.schema import COUNTRY, DEVELOPER_TYPE, USED, WANTED
from tallystar.star import read_star


@job
def top_technologies_dictionary_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's five most used technologies, breaking ties by name using English collation."""
    return most_used(read_star(spark, data_dir), collation="en")


@job
def desired_technologies_for_each_technology(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Find the three technologies most wanted by users of each technology, in a single pass."""
    answers = read_star(spark, data_dir).facts.select(USED, WANTED)
    pair_counts = count_pairs(answers, distinct_items(USED), list_items(WANTED))
    desired_counts = pair_counts.toDF("used_technology", "technology", "desired_count")
    return top_items(
        desired_counts, ["used_technology"], "technology", "desired_count", TOP_WANTED
    )


@job
def respondent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per salary with its country percentile, experience rank and difference from the peer average.

    The rank is null if years of experience is missing; the difference is null if the developer type is unknown.
    """
    star = read_star(spark, data_dir)
    percentiles, ranks, means = run_concurrently(
        spark,
        lambda: percentile_table(star.salaries_in(), ["country_id"], "salary"),
        lambda: rank_table(
            star.salaries_in(COUNTRY),
            ["years_of_experience"],
            "salary",
            "compensation_rank",
        ),
        lambda: compute_group_means(
            star.salaries_in(DEVELOPER_TYPE), PEER_KEYS, "salary"
        ),
    )
    scorecard = lookup_join(star.salaries_in(), percentiles, ["country_id", "salary"])
    scorecard = lookup_join(scorecard, ranks, ["years_of_experience", "salary"], "left")
    scorecard = star.named(
        compare_with_peers(scorecard, PEER_KEYS, "salary", means), COUNTRY
    )
    peer_difference = F.col("peer_difference").alias("difference_from_peer_average")
    return scorecard.select(
        "response_id",
        "country",
        "salary",
        "percentile",
        "compensation_rank",
        peer_difference,
    )
