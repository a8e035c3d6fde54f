"""Segment respondents by technology usage with k-means clustering.

A respondent's *profile* is the subset of the most common technologies that they use. Profiles are deduplicated
before clustering and weighted by respondent count.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.constants import constant_dataframe
from tallystar.functions.lists import SEPARATOR
from tallystar.jobs import job
from tallystar.models.features import (
    has_real_technology,
    most_frequent_values,
    distinct_technologies,
    build_token_encoder,
)
from tallystar.models.ridge import NotConvergedError
from tallystar.operators.items import explode_mentions
from tallystar.operators.joins import lookup_join
from tallystar.operators.top import top_rows
from tallystar.schema import DOUBLE, INT, LONG, TEXT, USED, Table, schema_of
from tallystar.sources.scratch import materialize, self_contained
from tallystar.sources.store import TableStore
from tallystar.star import read_star

NUM_SEGMENTS = 8
MAX_TECHNOLOGY_FEATURES = 50
# k-means converges when no centroid moves more than TOLERANCE. Reaching MAX_ITERATIONS raises an error.
TOLERANCE = 1e-3
MAX_ITERATIONS = 1_000
PROFILES_PER_TASK = 500_000

SEGMENT_SIZES = Table("segment_sizes", schema_of(segment=INT, segment_size=LONG))
SEGMENT_SHARES = Table(
    "segment_shares",
    schema_of(segment=INT, technology=TEXT, share=DOUBLE),
    comment="The share of a segment's respondents who use each technology",
)
_ASSIGNMENT_SCHEMA = schema_of(response_id=LONG, segment=INT, segment_size=LONG)


def _cluster(profiles: DataFrame, vocabulary: list[str]) -> DataFrame:
    # Initialization samples per partition, so reproducibility requires deterministic partitioning and row order.
    num_partitions = max(NUM_SEGMENTS, profiles.count() // PROFILES_PER_TASK)
    partitioned_df = profiles.repartition(
        num_partitions, "profile"
    ).sortWithinPartitions("profile")
    features_df = build_token_encoder(vocabulary).transform(
        partitioned_df.withColumn("tokens", F.split("profile", SEPARATOR))
    )
    # Unlike the block solver, the row solver handles having fewer profiles than segments.
    kmeans = KMeans(
        k=NUM_SEGMENTS,
        weightCol="users",
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
        seed=1,
        solver="row",
    )
    kmeans = kmeans.fit(features_df)
    if kmeans.summary.numIter >= MAX_ITERATIONS:
        raise NotConvergedError(
            f"The segments did not settle in {MAX_ITERATIONS} iterations"
        )
    return materialize(
        kmeans.transform(features_df).select(
            "profile", "users", (F.col("prediction") + 1).alias("segment")
        )
    )


def _fill_empty_segments(clustered_df: DataFrame) -> DataFrame:
    """Fill each empty segment by reassigning a frequent profile from a segment that has more than one."""
    top_profiles = top_rows(
        clustered_df, ["segment"], [F.desc("users"), "profile"], NUM_SEGMENTS
    ).collect()
    empty_segments = sorted(
        set(range(1, NUM_SEGMENTS + 1)) - {row.segment for row in top_profiles}
    )
    candidates = sorted(
        (-row.users, row.profile) for row in top_profiles if row.rank > 1
    )
    reassignments = [
        F.when(F.col("profile") == profile, segment)
        for segment, (_, profile) in zip(empty_segments, candidates)
    ]
    return clustered_df.withColumn("segment", F.coalesce(*reassignments, "segment"))


def _save_segment_stats(store: TableStore, profile_segments: DataFrame) -> None:
    sizes = profile_segments.groupBy("segment").agg(
        F.sum("users").alias("segment_size")
    )
    shares = (
        explode_mentions(profile_segments, "profile", "technology")
        .groupBy("segment", "technology")
        .agg(F.sum("users").alias("users"))
        .join(sizes, "segment")
        .withColumn("share", F.col("users") / F.col("segment_size"))
    )
    with store.transaction() as txn:
        txn.replace(SEGMENT_SIZES, sizes)
        txn.replace(SEGMENT_SHARES, shares)


@job
@self_contained
def segment_respondents(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Cluster respondents into eight segments based on their use of the 50 most common technologies.

    Each segment's size and technology shares are saved to help with labeling the segments.
    """
    respondents = read_star(spark, data_dir).facts.filter(has_real_technology(USED))
    vocabulary = most_frequent_values(
        respondents, F.explode(distinct_technologies(USED)), MAX_TECHNOLOGY_FEATURES
    )
    if not vocabulary:
        return constant_dataframe(spark, [], _ASSIGNMENT_SCHEMA)
    common_technologies = F.filter(
        distinct_technologies(USED), lambda technology: technology.isin(vocabulary)
    )
    respondent_profiles = respondents.select(
        "response_id", F.concat_ws(SEPARATOR, common_technologies).alias("profile")
    )
    profiles = materialize(
        respondent_profiles.groupBy("profile").agg(F.count("*").alias("users"))
    )
    profile_segments = _fill_empty_segments(_cluster(profiles, vocabulary))

    store = TableStore(spark, out)
    _save_segment_stats(store, profile_segments)
    assignments = lookup_join(respondent_profiles, profile_segments, ["profile"])
    return lookup_join(assignments, store.read(SEGMENT_SIZES), ["segment"]).select(
        *_ASSIGNMENT_SCHEMA.fieldNames()
    )
