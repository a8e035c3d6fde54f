"""Salary distribution analyses. Zero and negative salaries are included, and quantiles are never interpolated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.numbers import rounded_mean
from tallystar.jobs import job
from tallystar.operators.joins import lookup_join, with_group_aggregates
from tallystar.operators.ranking import quantile_position, values_at_positions
from tallystar.operators.top import top_rows
from tallystar.reports.standard import PEER_DIMENSIONS, PEER_KEYS
from tallystar.schema import COUNTRY, DEVELOPER_TYPE, SALARY_DIFFERENCE
from tallystar.sources.scratch import materialize
from tallystar.star import Star, read_star

EXPERIENCE_BANDS = (0, 2, 5, 10, 20, 30)
MIN_PEERS = 5
TOP_EARNERS = 3


@job
def salary_summary_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary quartiles, 90th percentile, minimum, maximum and mean per country."""
    star = read_star(spark, data_dir)
    percentiles = {
        "lowest": 0,
        "q1": 25,
        "median": 50,
        "q3": 75,
        "p90": 90,
        "highest": 100,
    }
    positions = {
        name: quantile_position(percentile) for name, percentile in percentiles.items()
    }
    summary_df = values_at_positions(
        star.salaries_in(),
        ["country_id"],
        "salary",
        positions,
        {"total": F.col("salary")},
    )
    return star.named(summary_df, COUNTRY).select(
        "country",
        F.col("group_size").alias("respondents"),
        *positions,
        rounded_mean(F.col("total"), F.col("group_size")).alias("average"),
    )


def experience_band(years: Column) -> Column:
    """Return the lower bound of the experience band, or null if ``years`` is null or negative."""
    return F.coalesce(
        *(F.when(years >= start, start) for start in reversed(EXPERIENCE_BANDS))
    )


@job
def salary_by_experience_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median salary per country and experience band, and the difference from the previous band."""
    star = read_star(spark, data_dir)
    years = F.col("years_of_experience")
    banded_df = (
        star.salaries_in()
        .filter(years >= 0)
        .withColumn("band_start", experience_band(years))
    )
    medians_df = values_at_positions(
        banded_df,
        ["country_id", "band_start"],
        "salary",
        {"median": quantile_position(50)},
    )
    previous_median = F.lag("median").over(
        Window.partitionBy("country_id").orderBy("band_start")
    )
    return star.named(medians_df, COUNTRY).select(
        "country",
        "band_start",
        F.col("group_size").alias("respondents"),
        "median",
        (F.col("median") - previous_median).cast(SALARY_DIFFERENCE).alias("step_up"),
    )


@job
def salary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response counts and mean salary by country, developer type and remote work, with all subtotals.

    ``total_level`` is the grouping ID (bits 4, 2 and 1 mark the rolled-up columns), which distinguishes a subtotal
    from a missing answer. Facts are pre-aggregated so that only the aggregates expand into the eight grouping sets.
    """
    star = read_star(spark, data_dir)
    aggregated_df = star.facts.groupBy(*PEER_KEYS, "remote_work").agg(
        F.count("*").alias("facts"),
        F.count("converted_comp_yearly").alias("stated"),
        F.sum("converted_comp_yearly").alias("total"),
    )
    cube_columns = ["country", "dev_type", "remote_work"]
    return (
        star.named(star.named(aggregated_df, COUNTRY), DEVELOPER_TYPE, how="left")
        .withColumnRenamed("developer_type", "dev_type")
        .cube(*cube_columns)
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            F.sum("facts").alias("responses"),
            F.sum("stated").alias("salaries"),
            rounded_mean(F.sum("total"), F.sum("stated")).alias("average_salary"),
        )
        .select("total_level", *cube_columns, "responses", "salaries", "average_salary")
    )


def _join_peer_dimensions(
    star: Star, salaries_df: DataFrame, *measures: Column | str
) -> DataFrame:
    dev_type = F.col("developer_type").alias("dev_type")
    return star.named(salaries_df, *PEER_DIMENSIONS).select(
        "response_id", "country", dev_type, "salary", *measures
    )


@job
def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salaries more than 1.5 * IQR below Q1 or above Q3, in peer groups of five or more."""
    star = read_star(spark, data_dir)
    salaries_df = star.salaries_in()
    positions = {"q1": quantile_position(25), "q3": quantile_position(75)}
    quartiles_df = materialize(
        values_at_positions(
            salaries_df, PEER_KEYS, "salary", positions, min_size=MIN_PEERS
        )
    )
    salary = F.col("salary")
    q1 = F.col("q1")
    q3 = F.col("q3")
    iqr_margin = (q3 - q1) * F.expr("1.5BD")
    outlier_side = F.when(salary < q1 - iqr_margin, "low").when(
        salary > q3 + iqr_margin, "high"
    )
    flagged_df = lookup_join(salaries_df, quartiles_df, PEER_KEYS).withColumn(
        "side", outlier_side
    )
    return _join_peer_dimensions(
        star, flagged_df.filter(F.isnotnull("side")), "q1", "q3", "side"
    )


@job
def top_earners_by_peer_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three earners per country and developer type, including ties.

    The top three salaries are computed first and then joined back, so tied rows do not skew a single task.
    """
    star = read_star(spark, data_dir)
    salaries_df = star.salaries_in()
    top_salaries_df = top_rows(
        salaries_df.select(*PEER_KEYS, "salary"),
        PEER_KEYS,
        [F.desc("salary")],
        TOP_EARNERS,
    )
    ranks_df = top_salaries_df.groupBy(*PEER_KEYS, "salary").agg(
        F.min("rank").alias("compensation_rank")
    )
    group_sizes_df = salaries_df.groupBy(*PEER_KEYS).agg(F.count("*").alias("peers"))
    rank_lookup_df = materialize(ranks_df.join(group_sizes_df, PEER_KEYS))
    top_earners_df = lookup_join(salaries_df, rank_lookup_df, [*PEER_KEYS, "salary"])
    return _join_peer_dimensions(star, top_earners_df, "compensation_rank", "peers")


@job
def peer_average_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out mean salary of each respondent's peer group.

    Peers share a country and developer type. With fewer than five peers, fall back to the country's other
    respondents, and with fewer than five of those, to all other respondents.
    """
    salaries_df = read_star(spark, data_dir).salaries_in(COUNTRY)
    group_totals_df = materialize(
        salaries_df.groupBy(*PEER_KEYS).agg(
            F.count("*").alias("n"), F.sum("salary").alias("total")
        )
    )

    def build_peer_stats(level: str, group_size: Column, total: Column) -> Column:
        return F.struct(
            F.lit(level).alias("peer_level"),
            (group_size - 1).alias("peers"),
            total.alias("total"),
        )

    totals_df = with_group_aggregates(
        group_totals_df,
        ["country_id"],
        country_n=F.sum("n"),
        country_total=F.sum("total"),
    )
    peer_stats = (
        F.when(
            F.isnotnull("dev_type_id") & (F.col("n") > MIN_PEERS),
            build_peer_stats("country_dev_type", F.col("n"), F.col("total")),
        )
        .when(
            F.col("country_n") > MIN_PEERS,
            build_peer_stats("country", F.col("country_n"), F.col("country_total")),
        )
        .otherwise(
            group_totals_df.agg(
                build_peer_stats("all", F.sum("n"), F.sum("total"))
            ).scalar()
        )
    )
    peer_stats_df = materialize(
        totals_df.withColumn("pool", peer_stats).select(*PEER_KEYS, "pool.*")
    )
    average = rounded_mean(F.col("total") - F.col("salary"), F.col("peers"))
    return lookup_join(salaries_df, peer_stats_df, PEER_KEYS, nulls_match=True).select(
        "response_id", "salary", "peer_level", "peers", average.alias("peer_average")
    )
