"""Jobs that run the five reports and capture their final plans, timings and operator metrics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.constants import constant_dataframe
from tallystar.jobs import job
from tallystar.reports.publication import publish_report
from tallystar.reports.standard import REPORTS
from tallystar.schema import DOUBLE, LONG, TEXT, Table, schema_of
from tallystar.sources.store import TableStore
from tallystar.star import read_star

PLAN_INDEX = Table(
    "report_plans",
    schema_of(
        report=TEXT,
        row_count=LONG,
        planning_seconds=DOUBLE,
        execution_seconds=DOUBLE,
        file_bytes=LONG,
        plan_file=TEXT,
    ),
    comment="The latest plan file, timings and volume of files scanned of each report",
)


@job
def capture_report_plans(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the five reports sequentially, save each plan and its timings to a text file, and list the files."""
    star = read_star(spark, data_dir)
    store = TableStore(spark, out)
    entries = []
    for report in REPORTS:
        steps = publish_report(report, star, store.location)
        metrics = zip(
            *(
                (
                    step.planning_seconds,
                    step.execution_seconds,
                    step.scanned("file bytes"),
                )
                for step in steps
            )
        )
        entries.append(
            (
                report.name,
                steps[-1].row_count,
                *map(sum, metrics),
                f"{store.location}/{report.plan_path}",
            )
        )
    return store.save(PLAN_INDEX, constant_dataframe(spark, entries, PLAN_INDEX.schema))


@job
def report_execution_figures(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the five reports, save their plans, and return their input row, group and output row counts.

    Inputs are counted using each report's filters. Operator metrics would depend on the physical plan, which
    may apply a filter after the aggregation or execute a step twice.
    """
    output_counts = dict(
        capture_report_plans(spark, data_dir, out)
        .select("report", "row_count")
        .collect()
    )
    star = read_star(spark, data_dir)
    report_stats = [
        report.groups(star)
        .count()
        .agg(
            F.lit(report.name).alias("report"),
            F.zeroifnull(F.sum("count")).alias("rows_in"),
            F.count("*").alias("group_count"),
            F.lit(output_counts[report.name]).cast("long").alias("rows_out"),
        )
        for report in REPORTS
    ]
    return reduce(DataFrame.union, report_stats)
