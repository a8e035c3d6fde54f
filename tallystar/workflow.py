"""End-to-end pipeline from a raw export to the five report files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.jobs import job
from tallystar.loading.exports import load_export, require_rows
from tallystar.loading.layout import cluster_facts
from tallystar.loading.runs import LoadReport
from tallystar.loading.setup import recreate_star
from tallystar.reports.publication import (
    control_totals,
    list_publication,
    publish_reports,
)
from tallystar.schema import CURRENT_EXPORT, STAR_TABLES
from tallystar.sources.store import TableStore
from tallystar.sources.tables import read_table
from tallystar.star import stored_star


def list_deliverables(store: TableStore) -> DataFrame:
    """Read back each table and report and return its row count and control total for reconciliation."""
    star = stored_star(store)
    table_totals = [
        star.table(table).agg(
            F.lit(table.name), F.lit("table"), *control_totals(table.columns[0])
        )
        for table in STAR_TABLES
    ]
    report_totals = list_publication(store.spark, store.location).select(
        F.col("report").alias("deliverable"),
        F.lit("report").alias("kind"),
        "row_count",
        "control_total",
    )
    return reduce(DataFrame.union, table_totals, report_totals)


def rebuild_and_report(store: TableStore, raw: DataFrame) -> LoadReport:
    """Rebuild the star schema from an export, cluster the fact table and publish reports to the store location.

    An empty export is rejected before any tables are dropped.
    """
    require_rows(raw)
    recreate_star(store)
    load_report = load_export(store, raw)
    cluster_facts(store)
    publish_reports(store.spark, stored_star(store), store.location)
    return load_report


@job
def run_full_workflow(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rebuild the star schema from the current export, write the five reports and return a summary of the outputs."""
    store = TableStore(spark, out)
    rebuild_and_report(store, read_table(spark, data_dir, CURRENT_EXPORT))
    return list_deliverables(store)
