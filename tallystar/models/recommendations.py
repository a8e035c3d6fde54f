"""Recommend technologies based on what users of the same technologies want to use next.

The model consists of two tables. ``AFFINITIES`` holds weighted association rules from a used technology to a
wanted one. ``POPULARITY`` ranks all technologies, serving as a tiebreaker and as a fallback when the rules
yield too few candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.analytics.technologies import wanted_unused_technologies
from tallystar.functions.lists import SEPARATOR, list_items
from tallystar.jobs import job
from tallystar.models.features import (
    has_real_technology,
    is_holdout,
    item_tokens,
    distinct_technologies,
    token,
)
from tallystar.models.registry import record_run
from tallystar.operators.items import count_pairs
from tallystar.operators.joins import lookup_join, get_shuffle_partitions
from tallystar.operators.numbering import add_row_numbers
from tallystar.operators.top import top_rows
from tallystar.parallel import map_concurrently, run_concurrently
from tallystar.schema import INT, LONG, NA, TEXT, USED, WANTED, Table, schema_of
from tallystar.sources.scratch import materialize, scratch_scope
from tallystar.sources.store import TableStore
from tallystar.star import read_star

NUM_RECOMMENDATIONS = 3
# Smoothing pseudo-count added to each technology's user count, which down-weights rare technologies.
PRIOR_USERS = 20
# Minimum confidence and support count for an association rule.
MIN_CONFIDENCE = 0.02
MIN_INTERESTED_USERS = 2

AFFINITIES = Table(
    "technology_affinities",
    schema_of(used=TEXT, technology=TEXT, popularity_rank=LONG, strength=LONG),
)
POPULARITY = Table(
    "technology_popularity", schema_of(technology=TEXT, popularity_rank=LONG)
)
RECOMMENDATIONS = Table(
    "technology_recommendations",
    schema_of(response_id=LONG, recommendation_rank=INT, technology=TEXT),
)


def _desired_technologies() -> Column:
    return F.array_remove(wanted_unused_technologies(), NA)


def _rank_technologies(train_df: DataFrame) -> DataFrame:
    """Count ``users`` per technology and rank technologies by the number of non-users who want them."""
    is_used = F.array_contains("used", F.col("technology"))
    counts = (
        train_df.select(distinct_technologies(USED).alias("used"), WANTED)
        .withColumn(
            "technology",
            F.explode(F.array_union("used", distinct_technologies(WANTED))),
        )
        .groupBy("technology")
        .agg(F.count_if(is_used).alias("users"), F.count_if(~is_used).alias("wishers"))
    )
    return add_row_numbers(
        counts, [], [F.desc("wishers"), "technology"], "popularity_rank"
    )


def train_recommender(store: TableStore, train_df: DataFrame) -> None:
    """Compute the affinity and popularity tables from facts and write both in one transaction."""
    with scratch_scope(), store.transaction() as txn:
        pairs = count_pairs(
            train_df.select(USED, WANTED),
            distinct_technologies(USED),
            _desired_technologies(),
        )
        popularity, pairs = run_concurrently(
            store.spark,
            lambda: _rank_technologies(train_df),
            lambda: materialize(
                pairs.filter(F.col("count") >= MIN_INTERESTED_USERS).toDF(
                    "used", "technology", "together"
                )
            ),
        )
        confidence = F.col("together") / (F.col("users") + PRIOR_USERS)
        rules = lookup_join(
            pairs,
            popularity.select(F.col("technology").alias("used"), "users"),
            ["used"],
        )
        # Squaring lets one strong rule outweigh many weak ones; integer strengths keep sums order-independent.
        rules = rules.filter(confidence >= MIN_CONFIDENCE).withColumn(
            "strength", F.floor(confidence**2 * 1e9)
        )
        txn.replace(POPULARITY, popularity)
        txn.replace(
            AFFINITIES,
            lookup_join(rules, popularity.select(*POPULARITY.columns), ["technology"]),
        )


def recommend(
    facts: DataFrame, affinities: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Join each fact row to its top three unused technologies. Each distinct toolset is scored only once."""
    facts_with_toolset = facts.withColumn(
        "toolset", F.array_join(distinct_technologies(USED), SEPARATOR)
    )
    # Scoring fans out the rows, so repartition first, on a key that avoids any further shuffles.
    group_cols = ["first_id", "toolset"]
    toolsets = (
        facts_with_toolset.groupBy("toolset")
        .agg(F.min("response_id").alias("first_id"))
        .repartition(get_shuffle_partitions(facts), "first_id")
        .withColumn("owned", F.split("toolset", SEPARATOR))
    )

    # Look up candidates by used technology (affinities) and by rank (popularity fallback).
    # For a toolset of size n, the n + 3 most popular technologies include at least three unused ones.
    fallback_ranks = F.sequence(F.lit(1), F.size("owned") + NUM_RECOMMENDATIONS).cast(
        "array<string>"
    )
    join_keys = F.concat(
        item_tokens("uses", F.col("owned")), item_tokens("place", fallback_ranks)
    )
    candidate_lookup = affinities.select(
        token("uses", F.col("used")).alias("cue"), *POPULARITY.columns, "strength"
    ).union(
        popularity.select(
            token("place", F.col("popularity_rank")), *POPULARITY.columns, F.lit(0)
        )
    )
    candidates = (
        lookup_join(
            toolsets.withColumn("cue", F.explode(join_keys)), candidate_lookup, ["cue"]
        )
        .filter(~F.array_contains("owned", F.col("technology")))
        .groupBy(*group_cols, *POPULARITY.columns)
        .agg(F.sum("strength").alias("score"))
    )
    top_candidates = top_rows(
        candidates,
        group_cols,
        [F.desc("score"), "popularity_rank"],
        NUM_RECOMMENDATIONS,
        "recommendation_rank",
    )
    return lookup_join(
        facts_with_toolset,
        materialize(
            top_candidates.select("toolset", "recommendation_rank", "technology")
        ),
        ["toolset"],
    )


def _evaluate_recommendations(
    holdout_df: DataFrame, affinities: DataFrame, popularity: DataFrame
) -> DataFrame:
    is_hit = F.array_contains(list_items(WANTED), F.col("technology")).alias("is_hit")
    return materialize(
        recommend(holdout_df, affinities, popularity).select(
            *RECOMMENDATIONS.columns, is_hit
        )
    )


def _count_hits(evaluated_df: DataFrame) -> Column:
    return evaluated_df.filter("is_hit").agg(F.count_distinct("response_id")).scalar()


@job
@scratch_scope()
def recommend_technologies(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Recommend three new technologies per holdout respondent, and count respondents who want at least one."""
    facts = read_star(spark, data_dir).facts
    store = TableStore(spark, out)
    train_recommender(store, facts.filter(~is_holdout() & has_real_technology(USED)))

    holdout_df = facts.filter(is_holdout() & has_real_technology(USED))
    affinities = store.read(AFFINITIES)
    popularity = store.read(POPULARITY)
    recommendations, baseline = map_concurrently(
        spark,
        lambda rules: _evaluate_recommendations(holdout_df, rules, popularity),
        [affinities, affinities.limit(0)],
    )
    metrics = recommendations.agg(
        F.count_if(F.col("recommendation_rank") == 1).alias("held_out")
    )
    metrics = metrics.withColumns(
        {"hits": _count_hits(recommendations), "baseline_hits": _count_hits(baseline)}
    )
    record_run(store, "recommendation", metrics)
    return store.save(RECOMMENDATIONS, recommendations)
