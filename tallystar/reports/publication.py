"""Publish the five reports and their executed query plans to fixed paths for downstream tools."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.jobs import job
from tallystar.loading.exports import load_export
from tallystar.loading.setup import copy_star
from tallystar.parallel import map_concurrently
from tallystar.plans.execution import Execution, recording
from tallystar.reports.standard import REPORTS, Report
from tallystar.schema import CURRENT_EXPORT, TOTAL
from tallystar.sources.csv_tables import publish_csv, read_csv
from tallystar.sources.files import SharedPath
from tallystar.sources.scratch import materialize, scratch_scope
from tallystar.sources.tables import read_table
from tallystar.star import Star, read_star, stored_star

log = logging.getLogger(__name__)


def publish_report(report: Report, star: Star, location: str) -> list[Execution]:
    """Write a report and its query plan, overwriting previous output, and return the recorded executions."""
    with scratch_scope(), recording() as executions:
        report_df = report.ordered(star)
        publish_csv(report_df, f"{location}/{report.result_path}")
    plan_text = "".join(
        f"==== {report.name}, step {number} ====\n{execution}\n"
        for number, execution in enumerate(executions, start=1)
    )
    SharedPath(report_df.sparkSession, f"{location}/{report.plan_path}").write_text(
        plan_text
    )
    log.info("Wrote %s and %s under %s", report.result_path, report.plan_path, location)
    return executions


def publish_reports(spark: SparkSession, star: Star, location: str) -> DataFrame:
    """Publish all five reports and return the summary from ``list_publication``."""
    map_concurrently(
        spark, lambda report: publish_report(report, star, location), REPORTS
    )
    return list_publication(spark, location)


def list_publication(spark: SparkSession, location: str) -> DataFrame:
    """Read back each report and return its paths, row count and control total. All reports and plans must exist."""
    root = SharedPath(spark, location)
    for report in REPORTS:
        plan_path = root / report.plan_path
        if not (
            (root / report.result_path).exists()
            and plan_path.exists()
            and plan_path.read_text()
        ):
            raise FileNotFoundError(
                f"{location} lacks the result or the plan of {report.name}"
            )
    totals = [
        read_csv(spark, (root / report.result_path).location, report.schema).agg(
            F.lit(report.name).alias("report"),
            F.lit(report.result_path).alias("result_path"),
            F.lit(report.plan_path).alias("plan_path"),
            *control_totals(report.control),
        )
        for report in REPORTS
    ]
    return reduce(DataFrame.union, totals)


def control_totals(column: str) -> list[Column]:
    """Return the row count and control total aggregates that consumers use to validate their copy."""
    return [
        F.count("*").alias("row_count"),
        F.zeroifnull(F.sum(F.col(column).cast(TOTAL))).alias("control_total"),
    ]


@job
def republish_reports(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the reports, load the current export into a copy of the star schema, and republish to the same paths."""
    store = copy_star(spark, data_dir, out)
    before = materialize(
        publish_reports(spark, read_star(spark, data_dir), store.location)
    )
    load_export(store, read_table(spark, data_dir, CURRENT_EXPORT))
    after = materialize(publish_reports(spark, stored_star(store), store.location))
    return before.select(F.lit(1).alias("publication"), "*").union(
        after.select(F.lit(2), "*")
    )
