"""Stratified sampling and confidence intervals for medians."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.numbers import ceil_div
from tallystar.jobs import job
from tallystar.operators.joins import lookup_join
from tallystar.operators.ranking import quantile_position, values_at_positions
from tallystar.schema import COUNTRY
from tallystar.sources.scratch import materialize
from tallystar.sources.store import save_table
from tallystar.star import read_star

SAMPLING_DIVISOR = 10
MIN_SALARIES_FOR_INTERVAL = 30
# 95% of a normal distribution lies within this many standard deviations of its mean.
Z_SCORE_95 = 1.96


def stratified_sample(
    df: DataFrame, stratum_col: str, key_col: str, divisor: int
) -> DataFrame:
    """Sample exactly ``ceil(size / divisor)`` rows from each stratum, adding ``stratum_size`` and ``weight``.

    Selects the rows with the lowest hashes of ``key_col``, which must be a unique 64-bit key. The hash is
    collision-free for such keys, so there are no ties and the sample does not depend on the storage layout.
    """

    def get_sample_size(size: Column) -> Column:
        return ceil_div(size, divisor)

    # Centre the hashes on the expected cutoff, since the range buckets are narrowest around zero.
    expected_cutoff = 2**64 // divisor - 2**63 - 1
    hashed_df = df.withColumn(
        "_lot", F.xxhash64(key_col).cast("decimal(20,0)") - expected_cutoff
    )
    cutoffs_df = materialize(
        values_at_positions(
            hashed_df, [stratum_col], "_lot", {"_last_lot": get_sample_size}
        )
    )
    size = F.col("group_size")
    return (
        lookup_join(hashed_df, cutoffs_df, [stratum_col])
        .filter(F.col("_lot") <= F.col("_last_lot"))
        .select(
            *df.columns,
            size.alias("stratum_size"),
            (size / get_sample_size(size)).alias("weight"),
        )
    )


@job
def sample_stratified_by_country(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save a deterministic 10% sample of each country's facts, with weights that sum to the country's row count."""
    star = read_star(spark, data_dir)
    sample_df = star.named(
        stratified_sample(star.facts, "country_id", "response_id", SAMPLING_DIVISOR),
        COUNTRY,
    )
    return save_table(sample_df, "sampled_responses", out).select(
        "response_id", "country", "stratum_size", "weight"
    )


@job
def median_salary_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median salary and its 95% bootstrap confidence interval for each country with at least 30 salaries.

    No resampling is needed. The rank of a bootstrap median among the n salaries is approximately normal with
    mean n/2 and standard deviation sqrt(n)/2, so the interval bounds are two exact order statistics.
    """
    star = read_star(spark, data_dir)
    positions = {
        "median": quantile_position(50),
        "low": lambda size: F.ceil((size - Z_SCORE_95 * F.sqrt(size)) / 2),
        "high": lambda size: F.ceil((size + Z_SCORE_95 * F.sqrt(size)) / 2),
    }
    intervals_df = values_at_positions(
        star.salaries_in(),
        ["country_id"],
        "salary",
        positions,
        min_size=MIN_SALARIES_FOR_INTERVAL,
    )
    return star.named(intervals_df, COUNTRY).select(
        "country", F.col("group_size").alias("respondents"), *positions
    )
