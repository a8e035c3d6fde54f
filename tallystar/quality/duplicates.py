"""Near-duplicate detection for responses that one person may have submitted under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.analytics.technologies import with_toolset
from tallystar.functions.lists import SEPARATOR
from tallystar.functions.text import row_key
from tallystar.jobs import job
from tallystar.operators.graphs import connected_components
from tallystar.operators.joins import lookup_join, with_group_aggregates
from tallystar.sources.scratch import materialize, self_contained
from tallystar.star import read_star

PROFILE_COLUMNS = (
    "country_id",
    "employment_id",
    "dev_type_id",
    "salary",
    "years_of_experience",
    "age",
)


def _find_near_duplicate_pairs(variants: DataFrame) -> DataFrame:
    """Find pairs of variants with the same profile whose toolsets differ by exactly one added technology.

    Fingerprints are an XOR of item hashes, so dropping each technology in turn gives the join keys for a
    variant's candidates, with at most one true match per technology. Candidates are then verified against
    the actual profile and toolset to rule out hash collisions.
    """
    subset_fingerprints = variants.withColumn(
        "dropped", F.explode(F.split("toolset", SEPARATOR))
    ).select(
        F.col("node").alias("longer"),
        F.col("fingerprint").bitwiseXOR(F.xxhash64("dropped")).alias("fingerprint"),
    )
    # Force a sort-merge join: Spark underestimates the exploded side and could otherwise broadcast it.
    full_fingerprints = variants.select(
        F.col("node").alias("shorter"), "fingerprint"
    ).hint("merge")
    pairs = materialize(
        subset_fingerprints.join(full_fingerprints, "fingerprint").select(
            "longer", "shorter"
        )
    )
    for side in ("longer", "shorter"):
        attributes = variants.select("node", "profile", "toolset")
        pairs = pairs.join(
            attributes.toDF(side, f"{side}_profile", f"{side}_toolset"), side
        )
    longer = F.split("longer_toolset", SEPARATOR)
    shorter = F.split("shorter_toolset", SEPARATOR)
    has_one_extra = (F.size(longer) == F.size(shorter) + 1) & (
        F.size(F.array_except(longer, shorter)) == 1
    )
    return pairs.filter(
        (F.col("longer_profile") == F.col("shorter_profile")) & has_one_extra
    ).select("longer", "shorter")


def _collapse_exact_duplicates(responses: DataFrame) -> DataFrame:
    """Deduplicate by profile and toolset, returning each variant's lowest response id, count and fingerprint."""
    fingerprint = F.aggregate(
        F.split("toolset", SEPARATOR),
        F.xxhash64("profile"),
        lambda acc, item: acc.bitwiseXOR(F.xxhash64(item)),
    )
    grouped = responses.groupBy("profile", "toolset")
    deduplicated = grouped.agg(
        F.min("response_id").alias("node"), F.count("*").alias("copies")
    )
    return materialize(deduplicated.withColumn("fingerprint", fingerprint))


@job
@self_contained
def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group responses with the same profile and salary whose toolsets differ by at most one added technology.

    Groups are connected components, so transitively linked responses can differ by more.
    """
    salaries = with_toolset(read_star(spark, data_dir).salaries_in())
    responses = salaries.select(
        "response_id", row_key(*PROFILE_COLUMNS).alias("profile"), "toolset"
    )
    variants = _collapse_exact_duplicates(responses)
    components = connected_components(_find_near_duplicate_pairs(variants))
    components_with_roots = components.union(
        components.select("root", "root").distinct()
    )
    duplicates = materialize(
        variants.join(components_with_roots, "node", "left")
        .filter(F.isnotnull("root") | (F.col("copies") > 1))
        .select(
            "profile", "toolset", "copies", F.coalesce("root", "node").alias("group_id")
        )
    )
    groups = materialize(
        with_group_aggregates(duplicates, ["group_id"], group_size=F.sum("copies"))
    )
    return lookup_join(responses, groups, ["profile", "toolset"]).select(
        "response_id", "group_id", "group_size"
    )
