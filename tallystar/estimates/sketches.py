"""Approximate aggregates from fixed-size, mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.analytics.technologies import with_toolset
from tallystar.cleaning.responses import get_accepted_responses
from tallystar.functions.numbers import percent
from tallystar.jobs import job
from tallystar.operators.joins import lookup_join
from tallystar.operators.summaries import (
    GRID_SIZE,
    approx_quantiles,
    coalesce_for_summary,
    quantile_grid,
    with_grid_index,
)
from tallystar.schema import (
    BINARY,
    COUNTRY,
    CURRENT_EXPORT,
    INT,
    LONG,
    SALARY,
    TEXT,
    Table,
    schema_of,
)
from tallystar.sources.scratch import materialize
from tallystar.sources.store import TableStore
from tallystar.sources.tables import read_table
from tallystar.star import read_star

QUANTILE_PERCENTAGES = (10, 25, 50, 75, 90, 99)

# Distinct counts are exact up to 2^13 and have a standard error of 1.1% above that.
DISTINCT_SKETCH_BITS = 13
RESPONDENT_SKETCHES = Table(
    "respondent_sketches",
    schema_of(country=TEXT, batch_no=INT, row_count=LONG, sketch=BINARY),
    comment="A Theta sketch of the ids that each delivery brought for each country",
    key=("country", "batch_no"),
)

# This many counters bound the frequency error at 0.025% of all respondents.
TOOLSET_COUNTERS = 10_000
COMMON_TOOLSET_SHARE = 0.0015
# Exceeds the number of toolsets that can reach COMMON_TOOLSET_SHARE, even with the maximum error.
MAX_COMMON_TOOLSETS = 1_000
# Per-task sketches are merged in this many groups before the final merge.
MERGE_GROUPS = 512


def _to_cents(amount_col: str) -> Column:
    return (F.col(amount_col) * 100).cast("long")


@job
def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six salary quantiles per country and overall (null country), with a rank error of at most 0.1%."""
    star = read_star(spark, data_dir)
    fractions = [percentage / 100 for percentage in QUANTILE_PERCENTAGES]
    agg_exprs = [
        F.count("*").alias("respondents"),
        approx_quantiles(_to_cents("salary"), fractions).alias("cents"),
    ]
    salaries_df = coalesce_for_summary(star.salaries_in(COUNTRY))
    by_country_df = star.named(
        salaries_df.groupBy("country_id").agg(*agg_exprs), COUNTRY
    )
    quantile_pairs = F.arrays_zip(F.lit(list(QUANTILE_PERCENTAGES)), "cents")
    return (
        by_country_df.unionByName(salaries_df.agg(*agg_exprs), allowMissingColumns=True)
        .select(
            "country",
            "respondents",
            F.inline(quantile_pairs).alias("quantile_percent", "salary"),
        )
        .withColumn("salary", (F.col("salary") * F.expr("0.01BD")).cast(SALARY))
        .select("country", "quantile_percent", "respondents", "salary")
    )


@job
def approx_salary_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each salary's percentile rank in its country to within 0.6 points, without shuffling the salaries.

    Each salary is looked up in its country's quantile grid. Results are exact for countries with fewer
    salaries than grid points.
    """
    star = read_star(spark, data_dir)
    salaries_df = star.salaries_in().withColumn("cents", _to_cents("salary"))
    by_country = coalesce_for_summary(salaries_df).groupBy("country_id")
    grids_df = by_country.agg(
        F.count("*").alias("size"), quantile_grid("cents").alias("grid")
    )
    joined_df = lookup_join(
        salaries_df, materialize(star.named(grids_df, COUNTRY)), ["country_id"]
    )
    indexed_df = with_grid_index(joined_df, "cents", "grid", "place")
    size = F.col("size")
    count_below = F.least(F.floor(F.col("place") * size / GRID_SIZE + 0.5), size - 1)
    percentile = percent(count_below, F.greatest(size - 1, F.lit(1)))
    return indexed_df.select(
        "response_id", "country", "salary", percentile.alias("percentile")
    )


def write_batch_sketches(store: TableStore, raw_df: DataFrame) -> None:
    """Upsert one sketch per country and batch. ``raw_df`` must contain complete batches.

    Earlier batches are not read, and reprocessing a batch replaces its sketches.
    """
    sketches_df = (
        get_accepted_responses(raw_df, ["country"], keep=["batch_no"])
        .groupBy("country", "batch_no")
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg("response_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    with store.transaction() as txn:
        txn.upsert(RESPONDENT_SKETCHES, materialize(sketches_df))


def respondents_so_far(store: TableStore) -> DataFrame:
    """Merge each country's sketches into cumulative row and distinct respondent counts per batch.

    A Theta sketch keeps the smallest hashes, so its estimate depends only on the set of ids.
    """
    cumulative_window = Window.partitionBy("country").orderBy("batch_no")
    merged_sketch = F.theta_union_agg("sketch", DISTINCT_SKETCH_BITS).over(
        cumulative_window
    )
    return store.read(RESPONDENT_SKETCHES).select(
        "country",
        "batch_no",
        F.sum("row_count").over(cumulative_window).alias("rows_so_far"),
        F.theta_sketch_estimate(merged_sketch).alias("respondents_so_far"),
    )


@job
def approx_distinct_respondents(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate the cumulative number of distinct respondents per country after each batch."""
    store = TableStore(spark, out)
    write_batch_sketches(store, read_table(spark, data_dir, CURRENT_EXPORT))
    return respondents_so_far(store)


@job
def approx_frequent_toolsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the complete technology sets shared by about 0.15% of respondents or more, with estimated counts.

    Each task keeps a fixed number of counters, so the long tail of rare sets is never shuffled.
    """
    partial_sketch = F.expr(f"approx_top_k_accumulate(toolset, {TOOLSET_COUNTERS})")
    merged_sketch = F.expr(f"approx_top_k_combine(part, {TOOLSET_COUNTERS})")
    top_toolsets = F.expr(f"approx_top_k_estimate(whole, {MAX_COMMON_TOOLSETS})")
    return (
        with_toolset(read_star(spark, data_dir).facts)
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(F.count("*").alias("n"), partial_sketch.alias("part"))
        # Group by a constant so that empty input yields no rows. A global aggregate would yield a null sketch.
        .groupBy(F.lit("all"))
        .agg(F.sum("n").alias("total_respondents"), merged_sketch.alias("whole"))
        .select(
            F.inline(top_toolsets).alias("toolset", "respondents"), "total_respondents"
        )
        .filter(
            F.col("respondents") >= F.col("total_respondents") * COMMON_TOOLSET_SHARE
        )
    )
