"""Tests for report output files and the query plans that produce them."""

from __future__ import annotations

import csv
import re
from decimal import Decimal
from pathlib import Path

import pytest

from tallystar.cleaning.responses import get_latest_responses
from tallystar.plans.capture import capture_report_plans
from tallystar.plans.execution import formatted_plan
from tallystar.reports import standard
from tallystar.reports.exports import export_csv, export_ordered_report
from tallystar.reports.publication import list_publication, publish_report
from tallystar.schema import CURRENT_EXPORT
from tallystar.sources.tables import read_table
from tallystar.star import read_star
from tests.support import assert_matches_sql

SORT_KEYS = {
    standard.SALARY_PERCENTILES: lambda row: (
        row["country"],
        -Decimal(row["percentile"]),
    ),
    standard.MOST_USED: lambda row: (row["country"], int(row["technology_rank"])),
    standard.EXPERIENCE_RANKING: lambda row: (
        Decimal(row["years_of_experience"]),
        int(row["compensation_rank"]),
        int(row["response_id"]),
    ),
    standard.MOST_WANTED: lambda row: int(row["technology_rank"]),
    standard.PEER_COMPARISON: lambda row: (
        row["country"],
        row["dev_type"],
        -Decimal(row["salary"]),
    ),
}
parametrize_reports = pytest.mark.parametrize(
    "report", standard.REPORTS, ids=lambda report: report.name
)


@pytest.fixture(scope="module")
def many_files_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@parametrize_reports
def test_report_part_files_have_headers_and_are_globally_sorted(
    many_files_spark, awkward_dir, tmp_path, report
):
    exported_df = export_csv(
        report.ordered(read_star(many_files_spark, awkward_dir)),
        report.name,
        str(tmp_path),
    )
    assert (
        exported_df.dtypes == many_files_spark.createDataFrame([], report.schema).dtypes
    )
    records = []
    for path in sorted(tmp_path.glob(f"{report.name}/*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            reader = csv.DictReader(file)
            assert reader.fieldnames == exported_df.columns
            records += reader
    assert len(records) == exported_df.count() > 0
    assert records == sorted(records, key=SORT_KEYS[report])


def test_line_numbers_are_consecutive_across_part_files_of_latest_export(
    many_files_spark, small_dir, awkward_dir, tmp_path
):
    export_ordered_report(many_files_spark, small_dir, str(tmp_path))
    lines_df = export_ordered_report(many_files_spark, awkward_dir, str(tmp_path))
    assert_matches_sql(lines_df, "export_ordered_report", awkward_dir)


def test_smaller_export_clears_stale_records_and_preserves_unrelated_files(
    spark, tmp_path
):
    export_csv(spark.range(30, numPartitions=3), "ids", str(tmp_path))
    (tmp_path / "ids" / "_notes").write_text("mine")
    export_csv(spark.range(1, numPartitions=1), "ids", str(tmp_path))
    assert [path.read_text() for path in sorted(tmp_path.glob("ids/[!.]*"))] == [
        "mine",
        "id\n0\n",
        "id\n",
        "id\n",
    ]


def test_list_publication_raises_when_report_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_publication(spark, str(tmp_path))


@parametrize_reports
def test_report_plans_prune_columns_and_avoid_python_udfs_and_windows_over_raw_rows(
    spark, small_dir, tmp_path, report
):
    for step in publish_report(report, read_star(spark, small_dir), str(tmp_path)):
        assert not re.search(
            "EvalPython|CartesianProduct|NestedLoop|main_branch|isFinalPlan=false",
            step.plan,
        )
        assert not re.search(
            "Window((?!Aggregate).)*Scan",
            " ".join(operator.name for operator in step.operators),
        )
        if "salary" in report.schema.names:
            assert re.search(
                r"PushedFilters: .*IsNotNull\(converted_comp_yearly\)", step.plan
            )


def test_response_ids_are_partially_deduplicated_before_shuffle(spark, small_dir):
    plan = formatted_plan(
        get_latest_responses(read_table(spark, small_dir, CURRENT_EXPORT), ["country"])
    )
    assert "row_number(), 1, Partial" in plan
    assert "ReadSchema: struct<row_no:bigint,response_id:string,country:string>" in plan


def test_writes_plan_file_with_timings_for_each_report(spark, small_dir, tmp_path):
    entries = capture_report_plans(spark, small_dir, str(tmp_path)).collect()
    assert sorted(entry.report for entry in entries) == sorted(
        report.name for report in standard.REPORTS
    )
    for entry in entries:
        plan_text = Path(entry.plan_file).read_text()
        assert entry.row_count > 0 and entry.execution_seconds > 0
        assert all(
            substring in plan_text
            for substring in (
                f"Rows: {entry.row_count}",
                "Execution time",
                "Scan parquet",
                "rows=",
            )
        )
        assert "fact_responses.parquet" in plan_text.split("step 2")[0]
        assert ("step 2" in plan_text) == (
            entry.report not in (standard.MOST_USED.name, standard.MOST_WANTED.name)
        )
        assert re.search(r"HashAggregate  rows=[1-9]", plan_text)
        assert entry.report == standard.PEER_COMPARISON.name or re.search(
            r"Window  rows=[1-9]", plan_text
        )
