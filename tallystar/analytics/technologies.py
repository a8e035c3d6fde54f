"""Analyses of used and wanted technologies. A respondent counts once per technology, even with duplicate mentions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.cleaning.rows import read_responses_by_edition
from tallystar.functions.lists import (
    distinct_items,
    has_any_item,
    canonicalize_items,
    list_items,
)
from tallystar.functions.numbers import ceil_div
from tallystar.jobs import job
from tallystar.operators.items import count_pairs, count_users, top_items
from tallystar.operators.joins import lookup_join, with_group_aggregates
from tallystar.operators.ranking import quantile_position, values_at_positions
from tallystar.reports.standard import TOP_USED, compare_salaries_with_peers
from tallystar.schema import COUNTRY, DEVELOPER_TYPE, USED, WANTED
from tallystar.sources.scratch import materialize
from tallystar.sources.store import save_table
from tallystar.star import read_star

TOP_TOOLSETS = 3


def wanted_unused_technologies() -> Column:
    """Return the technologies that a respondent wants but does not use."""
    return F.array_except(list_items(WANTED), list_items(USED))


def with_toolset(facts_df: DataFrame) -> DataFrame:
    """Filter to facts with at least one used technology and add the canonicalized list as the string ``toolset``."""
    return facts_df.filter(has_any_item(USED)).withColumn(
        "toolset", canonicalize_items(USED)
    )


@job
def technology_bridge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a bridge table with one row per response and technology, for tools that cannot split delimited lists."""
    lists_df = read_star(spark, data_dir).facts.select(
        "response_id",
        list_items(USED).alias("used"),
        list_items(WANTED).alias("wanted"),
    )
    mention_counts = [
        (F.size(name) - F.size(F.array_remove(name, F.col("technology"))))
        .cast("long")
        .alias(f"{name}_mentions")
        for name in ("used", "wanted")
    ]
    bridge_df = lists_df.withColumn(
        "technology", F.explode(F.array_union("used", "wanted"))
    )
    return save_table(
        bridge_df.select("response_id", "technology", *mention_counts),
        "technology_bridge",
        out,
    )


@job
def technology_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each technology's share of users per country, and the ratio to its global share."""
    star = read_star(spark, data_dir)
    user_counts_df = materialize(
        count_users(star.facts_in(COUNTRY), ["country_id"], USED, "technology")
    )
    country_totals_df = with_group_aggregates(
        user_counts_df, ["country_id"], listers=F.sum("firsts")
    )
    totals_df = with_group_aggregates(
        country_totals_df, ["technology"], all_users=F.sum("users")
    )
    share = F.col("users") / F.col("listers")
    overall_share = F.col("all_users") / user_counts_df.agg(F.sum("firsts")).scalar()
    return star.named(totals_df, COUNTRY).select(
        "country",
        "technology",
        "users",
        share.alias("share"),
        (share / overall_share).alias("specialization"),
    )


@job
def technology_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intended retention, churn and adoption per technology, among respondents who filled in both lists."""
    is_used, is_wanted = (
        F.array_contains(name, F.col("technology")) for name in ("used", "wanted")
    )
    return (
        read_star(spark, data_dir)
        .facts.filter(has_any_item(USED) & has_any_item(WANTED))
        .select(list_items(USED).alias("used"), list_items(WANTED).alias("wanted"))
        .withColumn("technology", F.explode(F.array_union("used", "wanted")))
        .groupBy("technology")
        .agg(
            F.count_if(is_used & is_wanted).alias("keepers"),
            F.count_if(~is_wanted).alias("leavers"),
            F.count_if(~is_used).alias("newcomers"),
        )
        .withColumn(
            "retention", F.try_divide("keepers", F.col("keepers") + F.col("leavers"))
        )
    )


@job
def technology_switch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count intended switches between technologies, with each flow's share of its source's total outflow."""
    answers_df = read_star(spark, data_dir).facts.select(USED, WANTED)
    transitions_df = count_pairs(
        answers_df,
        F.array_except(list_items(USED), list_items(WANTED)),
        wanted_unused_technologies(),
    )
    flows_df = materialize(
        transitions_df.toDF("from_technology", "to_technology", "switchers")
    )
    share = (F.col("switchers") / F.col("outflow")).alias("flow_share")
    return with_group_aggregates(
        flows_df, ["from_technology"], outflow=F.sum("switchers")
    ).select(*flows_df.columns, share)


@job
def technology_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count, lift and Jaccard similarity for pairs of technologies used together."""
    answers_df = read_star(spark, data_dir).facts.select(USED)
    user_counts_df = materialize(count_users(answers_df, [], USED, "technology"))
    pairs_df = count_pairs(answers_df, distinct_items(USED)).toDF(
        "technology_a", "technology_b", "together"
    )
    for side in "ab":
        pairs_df = lookup_join(
            pairs_df,
            user_counts_df.drop("firsts").toDF(f"technology_{side}", side),
            [f"technology_{side}"],
        )
    pair_count = F.col("together")
    count_a = F.col("a")
    count_b = F.col("b")
    return pairs_df.select(
        "technology_a",
        "technology_b",
        "together",
        (
            pair_count
            / count_a
            / count_b
            * user_counts_df.agg(F.sum("firsts")).scalar()
        ).alias("lift"),
        (pair_count / (count_a + count_b - pair_count)).alias("jaccard"),
    )


@job
def top_toolsets_by_developer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common toolsets (full sets of used technologies) per developer type."""
    star = read_star(spark, data_dir)
    counts_df = (
        with_toolset(star.facts)
        .groupBy("dev_type_id", "toolset")
        .agg(F.count("*").alias("respondents"))
    )
    top_df = top_items(
        counts_df, ["dev_type_id"], "toolset", "respondents", TOP_TOOLSETS
    )
    dev_type = F.col("developer_type").alias("dev_type")
    return star.named(top_df, DEVELOPER_TYPE).select(
        dev_type, "toolset", "respondents", "toolset_rank"
    )


@job
def technology_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each technology, count users earning above their peer average and compute all users' median difference from it."""
    comparison_df = compare_salaries_with_peers(read_star(spark, data_dir))
    differences_df = comparison_df.select(
        "peer_difference", F.explode(distinct_items(USED)).alias("technology")
    )
    sum_exprs = {"above_peers": (F.col("peer_difference") > 0).cast("long")}
    premium_df = values_at_positions(
        differences_df,
        ["technology"],
        "peer_difference",
        {"median_difference": quantile_position(50)},
        sum_exprs,
    )
    return premium_df.withColumnRenamed("group_size", "users")


def _max_rank_below_top_decile(size: Column) -> Column:
    """Return the top-decile cutoff rank. A percentile rounds to 90.00 or more once 89.995% of other salaries are lower."""
    return F.greatest(ceil_div((size - 1) * 89_995, 100_000), F.lit(1))


@job
def top_decile_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most used technologies in each country's top salary decile, with user counts in and outside it.

    A single salary threshold per country determines decile membership, which avoids ranking every salary.
    """
    star = read_star(spark, data_dir)
    salaries_df = star.salaries_in()
    thresholds_df = materialize(
        values_at_positions(
            salaries_df, ["country_id"], "salary", {"bar": _max_rank_below_top_decile}
        )
    )
    joined_df = lookup_join(salaries_df, thresholds_df, ["country_id"])
    is_top = F.col("salary") > F.col("bar")
    counts_df = (
        joined_df.select(
            "country_id",
            is_top.alias("is_top"),
            F.explode(distinct_items(USED)).alias("technology"),
        )
        .groupBy("country_id", "technology")
        .agg(
            F.count_if("is_top").alias("top_users"),
            F.count_if(~F.col("is_top")).alias("other_users"),
        )
        .filter(F.col("top_users") > 0)
    )
    top_df = top_items(counts_df, ["country_id"], "technology", "top_users", TOP_USED)
    return star.named(top_df, COUNTRY).select(
        "country", "technology", "top_users", "other_users", "technology_rank"
    )


@job
def technology_trend_between_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each technology's share of users in the legacy and current editions, and the current-to-legacy ratio."""
    user_counts_df = materialize(
        count_users(
            read_responses_by_edition(spark, data_dir, [USED]),
            ["edition"],
            USED,
            "technology",
        )
    )
    editions = ["legacy", "current"]
    trend_df = (
        user_counts_df.groupBy("technology")
        .pivot("edition", editions)
        .sum("users")
        .fillna(0)
    )
    for edition in editions:
        respondent_count = (
            user_counts_df.filter(F.col("edition") == edition)
            .agg(F.sum("firsts"))
            .scalar()
        )
        trend_df = trend_df.withColumn(
            f"{edition}_share", F.zeroifnull(F.col(edition) / respondent_count)
        )
        trend_df = trend_df.withColumnRenamed(edition, f"{edition}_users")
    return trend_df.withColumn("growth", F.try_divide("current_share", "legacy_share"))
