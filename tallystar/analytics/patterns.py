"""Frequent itemset mining and PageRank across all technologies."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.analytics.technologies import wanted_unused_technologies
from tallystar.functions.lists import SEPARATOR, distinct_items
from tallystar.jobs import job
from tallystar.operators.graphs import page_rank
from tallystar.operators.items import (
    count_pairs,
    count_users,
    explode_mentions,
    find_frequent_itemsets,
)
from tallystar.parallel import map_concurrently
from tallystar.schema import USED, WANTED
from tallystar.sources.scratch import materialize
from tallystar.star import read_star

# An itemset is frequent if its support is at least 1 / MIN_SUPPORT_DIVISOR and its count at least MIN_SUPPORT_COUNT.
MIN_SUPPORT_DIVISOR = 100
MIN_SUPPORT_COUNT = 5

PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85


@job
def frequent_technology_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of used technologies, of any size, with at least 1% support."""
    facts_df = read_star(spark, data_dir).facts
    user_counts_df = materialize(count_users(facts_df, [], USED, "item_set"))
    respondent_count = user_counts_df.agg(F.zeroifnull(F.sum("firsts"))).first()[0]
    min_count = max(
        math.ceil(respondent_count / MIN_SUPPORT_DIVISOR), MIN_SUPPORT_COUNT
    )
    frequent_items_df = user_counts_df.filter(F.col("users") >= min_count).drop(
        "firsts"
    )
    # Safe to collect: the number of frequent items is at most 100 times the mean list length.
    technologies = [row.item_set for row in frequent_items_df.collect()]
    return frequent_items_df.union(
        find_frequent_itemsets(facts_df, USED, technologies, min_count)
    ).select(
        F.col("item_set").alias("technologies"),
        F.size(F.split("item_set", SEPARATOR)).alias("set_size"),
        F.col("users").alias("respondents"),
        F.try_divide("users", F.lit(respondent_count)).alias("support"),
    )


@job
def technology_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank over edges from each technology a respondent uses to each one they want but do not use."""
    answers_df = read_star(spark, data_dir).facts.select(USED, WANTED)
    combined_lists_df = answers_df.select(
        F.concat_ws(SEPARATOR, USED, WANTED).alias("items")
    )
    technologies_df = (
        explode_mentions(combined_lists_df, "items", "node").select("node").distinct()
    )
    transitions_df = count_pairs(
        answers_df, distinct_items(USED), wanted_unused_technologies()
    ).toDF("source", "target", "weight")
    nodes_df, edges_df = map_concurrently(
        spark, materialize, [technologies_df, transitions_df]
    )
    return page_rank(nodes_df, edges_df, PAGERANK_ITERATIONS, PAGERANK_DAMPING).toDF(
        "technology", "score"
    )
