"""Post-load integrity and row count checks for the star schema."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.jobs import job
from tallystar.quality.constraints import audit_constraints
from tallystar.schema import COUNTRY, DIMENSIONS, FACTS, STAR_TABLES
from tallystar.star import Star, read_star

log = logging.getLogger(__name__)

# Row counts that these tables should exceed once a complete survey is loaded.
THRESHOLDS = {COUNTRY.table.name: 100, FACTS.name: 50_000}


def star_metrics(star: Star) -> DataFrame:
    """Return the four table row counts and the non-null salary count, checked against thresholds where defined."""
    counts = star.facts.agg(
        F.count("*").alias(FACTS.name),
        F.count("converted_comp_yearly").alias("non_null_salaries"),
    ).unpivot([], None, "metric", "metric_value")
    for dimension in DIMENSIONS:
        counts = counts.union(
            star.members(dimension).agg(F.lit(dimension.table.name), F.count("*"))
        )
    threshold = F.coalesce(
        *(
            F.when(F.col("metric") == name, row_count)
            for name, row_count in THRESHOLDS.items()
        )
    )
    passed = F.col("metric_value") > threshold
    status = F.when(passed, "PASS").when(~passed, "WARNING")
    return counts.withColumns({"threshold": threshold.cast("long"), "status": status})


def log_verification(star: Star) -> None:
    """Log the five load metrics. Low row counts produce a warning and never fail the job."""
    for metric, value, threshold, status in star_metrics(star).collect():
        if status == "WARNING":
            log.warning(
                "%s: %d rows, but more than %d are expected", metric, value, threshold
            )
        else:
            log.info("%s: %d", metric, value)


@job
def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count table rows and salaries, flagging low country or response counts. All tables must exist."""
    return star_metrics(read_star(spark, data_dir))


@job
def audit_star_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each constraint in the four star schema tables, which other tools may have written."""
    star = read_star(spark, data_dir)
    audit_results = [
        audit_constraints(star.table(table), [], table, star).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in STAR_TABLES
    ]
    return reduce(DataFrame.union, audit_results).withColumn(
        "passed", F.col("violations") == 0
    )
