"""Tests that every job with an exact plain SQL equivalent returns the same result as that query."""

from __future__ import annotations

import pytest

from tallystar.jobs import get_registered_jobs
from tallystar.plain_sql import has_plain_sql
from tallystar.reports.standard import REPORTS
from tests.awkward import edge_case_tables
from tests.support import assert_matches_sql, write_tables

JOBS = {name: job for name, job in get_registered_jobs().items() if has_plain_sql(name)}

# Jobs whose result depends on whether a value in the current export exceeds a column limit.
LOAD_JOBS = [
    "load_resume_after_stop",
    "load_star_incremental",
    "load_star_initial",
    "republish_reports",
    "run_full_workflow",
    "stream_load_star",
    "verify_access_paths",
]
# Together, these jobs cover every code path that depends on table size.
SIZE_DEPENDENT_JOBS = [
    "audit_repeated_ids",
    "check_primary_keys",
    "extend_dimensions",
    "load_csv_files",
    "load_star_incremental",
    "merge_dimension_members",
    "peer_average_with_fallback",
    "publish_staged_facts",
    "respondent_scorecard",
    "salary_outliers",
    "technology_share_by_country",
    "top_technology_changes_after_load",
    *(report.name for report in REPORTS),
]
CASES = [
    *(("large_spark", "awkward_dir", name) for name in SIZE_DEPENDENT_JOBS),
    *(("spark", "oversized_dir", name) for name in LOAD_JOBS),
    *(
        ("spark", data_fixture, name)
        for data_fixture in ("small_dir", "awkward_dir")
        for name in JOBS
    ),
]


@pytest.fixture(scope="module")
def oversized_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("oversized"), **edge_case_tables(oversized_export=True)
    )


def compare(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)


@pytest.fixture(scope="module")
def comparisons(request, pool):
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    return {
        case: pool.submit(compare, *map(request.getfixturevalue, case[:2]), case[2])
        for case in selected_cases
    }


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_plain_sql(comparisons, case):
    comparisons[case].result()
