"""CSV export jobs. Each returns its output, read back with an explicit schema.

``out`` is the output directory. Each export writes to a fixed path under it and overwrites the previous output.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.jobs import job
from tallystar.operators.numbering import add_file_order_row_numbers
from tallystar.reports import standard
from tallystar.sources.csv_tables import publish_csv, read_csv
from tallystar.sources.scratch import create_scratch_location, scratch_scope
from tallystar.star import read_star

log = logging.getLogger(__name__)


def export_csv(df: DataFrame, path: str, out: str | None = None) -> DataFrame:
    """Write ``df`` as CSV with a header to ``path`` under ``out``, preserving row order, and read it back."""
    output_dir = (
        f"{(out or create_scratch_location(df.sparkSession)).rstrip('/')}/{path}"
    )
    publish_csv(df, output_dir)
    log.info("Wrote %s", output_dir)
    return read_csv(df.sparkSession, output_dir, df.schema)


@scratch_scope()
def _export_report(
    report: standard.Report, spark: SparkSession, data_dir: str, out: str | None
) -> DataFrame:
    return export_csv(
        report.ordered(read_star(spark, data_dir)), report.result_path, out
    )


@job
def salary_percentile_by_country(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report each salary's percentile within its country, from 0 (lowest) to 100."""
    return _export_report(standard.SALARY_PERCENTILES, spark, data_dir, out)


@job
def top_technologies_by_country(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report each country's five most used technologies."""
    return _export_report(standard.MOST_USED, spark, data_dir, out)


@job
def compensation_rank_by_experience(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report each salary's rank among respondents with the same years of experience, highest first."""
    return _export_report(standard.EXPERIENCE_RANKING, spark, data_dir, out)


@job
def desired_technologies_of_python_users(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report the three technologies that Python users most want to work with."""
    return _export_report(standard.MOST_WANTED, spark, data_dir, out)


@job
def salary_versus_peer_average(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report each salary's difference from the mean for its country and developer type."""
    return _export_report(standard.PEER_COMPARISON, spark, data_dir, out)


@job
def export_ordered_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the experience ranking and return its rows numbered in file order."""
    report_df = _export_report(standard.EXPERIENCE_RANKING, spark, data_dir, out)
    return add_file_order_row_numbers(report_df, "line_no").select(
        "line_no", *report_df.columns
    )


@job
def flatten_star(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the star schema as one denormalized table for tools that do not support joins."""
    responses = (
        read_star(spark, data_dir).responses().filter(F.col("country").isNotNull())
    )
    return export_csv(responses, "flat_responses", out)
