"""Test every exact job on a small synthetic dataset against manually computed results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from typing import NamedTuple

import pytest

from tallystar.jobs import get_registered_jobs
from tallystar.schema import USED, WANTED
from tests.support import (
    assert_same_rows,
    make_raw_rows,
    collect_sorted_tuples,
    write_tables,
)


def make_fact_row(response_id, salary, years, used, wanted=None):
    return response_id, 1, 5, 9, Decimal(salary), Decimal(years), used, wanted


def sent(batch_no, day, response_id, country, salary, used, **overrides):
    answers = {
        "dev_type": "Builder",
        "converted_comp_yearly": salary,
        "language_have_worked_with": used,
    }
    metadata = {"batch_no": batch_no, "submitted_at": datetime(2025, 3, day)}
    return {
        "response_id": response_id,
        "country": country,
        **answers,
        **metadata,
        **overrides,
    }


# The five Aland builders have a mean salary of 34. The export nulls response 1's salary and inserts a response from Zed.
TABLES = {
    "dim_country": [(1, "Aland"), (2, "NA")],
    "dim_employment": [(5, "Hired")],
    "dim_developer_type": [(9, "Builder")],
    "fact_responses": [
        make_fact_row(1, 10, 1, "Python;Q9", "Q9;R"),
        make_fact_row(2, 10, 1, "Python", "R;R"),
        make_fact_row(3, 20, 1, "Python"),
        make_fact_row(4, 30, 6, " Python ;;", "Python"),
        make_fact_row(5, 100, 6, "Python;Python;python"),
        {"response_id": 6, "country_id": 2, USED: "NA", "remote_work": "Remote"},
    ],
    "survey_rows": make_raw_rows(
        sent(1, 20, "1", "Aland", "$5", "R", years_code="<1"),
        sent(2, 20, "+1", " Aland", "NA", "R; ;R"),
        sent(2, 3, "7", "Zed", "1e1", "Python"),
        {"batch_no": 2, "response_id": "7.0", "country": "Mid"},
    ),
    "survey_legacy_rows": make_raw_rows(
        {
            "response_id": "1",
            "converted_comp": "$5",
            "years_code_professional": "3",
            USED: "Python",
        },
        {"batch_no": 2, "response_id": "2", "country": "Zed", "converted_comp": "1e13"},
    ),
    "survey_files": [(1, "f.csv", "Country,ResponseID\nAland, 4\n")],
    "fact_staged": [
        {"response_id": response_id, "country_id": country_id, "batch_no": batch_no}
        for response_id, country_id, batch_no in [
            (8, 1, 1),
            (8, 1, 1),
            (None, 3, 2),
            (1, 2, 3),
        ]
    ],
    "dim_staged": [(1, "country", "A"), (1, "country", None)],
}


class ExpectedResult(NamedTuple):
    """Expected job output after filtering by `where`, selecting `columns` and sorting."""

    columns: str
    rows: list[tuple]
    where: str = "true"


COUNTRY_FILTER = "dimension_name = 'country'"
EXPECTED = {
    "salary_percentile_by_country": ExpectedResult(
        "response_id percentile", [(1, 0), (2, 0), (3, 50), (4, 75), (5, 100)]
    ),
    "top_technologies_by_country": ExpectedResult(
        "technology_rank technology usage_count",
        [(1, "NA", 1), (1, "Python", 6), (2, "Q9", 1), (3, "python", 1)],
    ),
    "compensation_rank_by_experience": ExpectedResult(
        "response_id compensation_rank", [(1, 2), (2, 2), (3, 1), (4, 2), (5, 1)]
    ),
    "desired_technologies_of_python_users": ExpectedResult(
        "technology_rank technology desired_count",
        [(1, "R", 3), (2, "Python", 1), (3, "Q9", 1)],
    ),
    "salary_versus_peer_average": ExpectedResult(
        "average_peer_salary difference_from_peer_average",
        [(34, -24), (34, -24), (34, -14), (34, -4), (34, 66)],
    ),
    "export_ordered_report": ExpectedResult(
        "line_no response_id", [(1, 3), (2, 1), (3, 2), (4, 5), (5, 4)]
    ),
    "flatten_star": ExpectedResult(
        "country developer_type",
        [("Aland", "Builder"), ("NA", None)],
        "response_id > 4",
    ),
    "top_technologies_dictionary_ties": ExpectedResult(
        "technology", [("python",)], "technology_rank = 2"
    ),
    "desired_technologies_for_each_technology": ExpectedResult(
        "technology desired_count technology_rank",
        [("Q9", 1, 1), ("R", 1, 2)],
        "used_technology <> 'Python'",
    ),
    "respondent_scorecard": ExpectedResult(
        "percentile compensation_rank difference_from_peer_average",
        [(75, 2, -4)],
        "response_id = 4",
    ),
    "report_execution_figures": ExpectedResult(
        "rows_in group_count rows_out",
        [(5, 1, 5), (5, 1, 5), (5, 2, 5), (5, 3, 3), (9, 4, 4)],
    ),
    "republish_reports": ExpectedResult(
        "publication row_count control_total",
        [(1, 5, 225), (2, 5, 200)],
        "result_path = 'output/query_1_results.csv'",
    ),
    "run_full_workflow": ExpectedResult(
        "row_count control_total", [(0, 0), (1, 1), (2, 8), (3, 6)], "kind = 'table'"
    ),
    "salary_summary_by_country": ExpectedResult(
        "lowest q1 median q3 p90 highest average", [(10, 10, 20, 30, 100, 100, 34)]
    ),
    "salary_by_experience_band": ExpectedResult(
        "band_start respondents median step_up", [(0, 3, 10, None), (5, 2, 30, 20)]
    ),
    "salary_cube": ExpectedResult(
        "dev_type responses salaries average_salary",
        [(None, 1, 0, None), ("Builder", 5, 5, 34)],
        "total_level = 5",
    ),
    "salary_outliers": ExpectedResult("response_id q1 q3 side", [(5, 10, 30, "high")]),
    "top_earners_by_peer_group": ExpectedResult(
        "response_id compensation_rank peers", [(3, 3, 5), (4, 2, 5), (5, 1, 5)]
    ),
    "peer_average_with_fallback": ExpectedResult(
        "peer_level peers peer_average", [("all", 4, 35)], "response_id = 4"
    ),
    "pay_position_by_answer": ExpectedResult(
        "respondents average_percentile", 5 * [(5, 45)]
    ),
    "answer_shares_by_country": ExpectedResult(
        "answer respondents share_percent",
        [(None, 5, 100), ("Remote", 1, 100)],
        "attribute = 'remote_work'",
    ),
    "technology_share_by_country": ExpectedResult(
        "users share specialization", [(1, 0.2, 1.2)], "technology = 'Q9'"
    ),
    "technology_retention": ExpectedResult(
        "technology keepers leavers newcomers",
        [("Python", 1, 2, 0), ("Q9", 1, 0, 0), ("R", 0, 0, 2)],
    ),
    "technology_switch_flows": ExpectedResult(
        "from_technology to_technology switchers flow_share", [("Python", "R", 2, 1)]
    ),
    "technology_pairs": ExpectedResult(
        "technology_b together lift jaccard",
        [("Q9", 1, 1.2, 0.2), ("python", 1, 1.2, 0.2)],
    ),
    "top_toolsets_by_developer_type": ExpectedResult(
        "toolset respondents toolset_rank",
        [("Python", 3, 1), ("Python;Q9", 1, 2), ("Python;python", 1, 3)],
    ),
    "technology_salary_premium": ExpectedResult(
        "users above_peers median_difference", [(1, 0, -24), (1, 1, 66), (5, 1, -14)]
    ),
    "top_decile_technologies": ExpectedResult(
        "technology top_users other_users", [("Python", 1, 4), ("python", 1, 0)]
    ),
    "technology_bridge": ExpectedResult(
        "used_mentions wanted_mentions", [(0, 2), (1, 0)], "response_id = 2"
    ),
    "frequent_technology_sets": ExpectedResult(
        "technologies respondents support", [("Python", 5, 5 / 6)]
    ),
    # Four technologies get only the base score. R also gets 0.85 of two base scores, which normalises to 2.7 / 6.7.
    "technology_influence_rank": ExpectedResult(
        "technology", [("R",)], "abs(score - 2.7 / 6.7) < 1e-6"
    ),
    "technology_trend_between_editions": ExpectedResult(
        "technology growth", [("Python", 0.5), ("R", None)]
    ),
    "upsert_change_log": ExpectedResult(
        "response_id action cleared_values", [(1, "update", 4), (7, "insert", 0)]
    ),
    "refresh_peer_averages": ExpectedResult(
        "country average_before average_after", [("Aland", 34, 40), ("Zed", None, 10)]
    ),
    "top_technology_changes_after_load": ExpectedResult(
        "count_before rank_before count_after rank_after",
        [(0, None, 2, 2), (1, 2, 0, None), (1, 3, 1, 3), (6, 1, 5, 1)],
        "country = 'Aland'",
    ),
    "benchmark_new_salaries": ExpectedResult(
        "response_id salary stored_salaries percentile", [(7, 10, 0, None)]
    ),
    "clean_responses": ExpectedResult(
        "response_id converted_comp_yearly years_of_experience accepted",
        [
            (None, None, None, False),
            (1, None, None, True),
            (1, 5, 0.5, True),
            (7, 10, None, True),
        ],
    ),
    "parse_salary_text": ExpectedResult(
        "salary outcome row_count",
        [
            (None, "invalid", 1),
            (None, "missing", 1),
            (None, "too_large", 1),
            (5, "parsed", 2),
            (10, "parsed", 1),
        ],
    ),
    "parse_years_text": ExpectedResult(
        "years_of_experience outcome row_count",
        [(None, "missing", 5), (0.5, "phrase", 1)],
    ),
    "first_non_empty_years": ExpectedResult(
        "source_column years_text", [(None, None), ("years_code_professional", "3")]
    ),
    "split_technology_lists": ExpectedResult(
        "used wanted", [(("R", "R"), ())], "row_no = 2"
    ),
    "quarantine_rejected_rows": ExpectedResult(
        "row_no reason raw_response_id", [(4, "bad_id", "7.0")]
    ),
    "scrub_na_answers": ExpectedResult(
        f"response_id {WANTED}", [(4, "Python"), (5, None)], "response_id > 3"
    ),
    "combine_survey_editions": ExpectedResult(
        "response_id edition converted_comp_yearly",
        [
            (1, "current", None),
            (1, "legacy", 5),
            (2, "legacy", None),
            (7, "current", 10),
        ],
    ),
    "read_csv_records": ExpectedResult(
        "record_no response_id country age", [(1, "4", "Aland", None)]
    ),
    "resolve_csv_headers": ExpectedResult(
        "header_name field_no", [("Country", 1), ("ResponseID", 2)], "field_no > 0"
    ),
    "build_dimensions": ExpectedResult(
        "member_id member_name", [(1, "Aland"), (1, "Builder"), (2, "Mid"), (3, "Zed")]
    ),
    "extend_dimensions": ExpectedResult(
        "member_id member_name", [(3, "Mid"), (4, "Zed")], "is_new"
    ),
    "lookup_dimension_keys": ExpectedResult(
        "row_no dev_type_id", [(3, 9), (4, None)], "outcome = 'unknown_country'"
    ),
    "merge_dimension_members": ExpectedResult(
        "member_id surviving_id facts_after", [(1, 1, 5), (2, 2, 1)], COUNTRY_FILTER
    ),
    "create_star_schema": ExpectedResult(
        "ordinal max_length filled_rows", [(10, 255, 1)], "column_name = 'remote_work'"
    ),
    "load_star_initial": ExpectedResult(
        "response_id country_id converted_comp_yearly", [(1, 1, None), (7, 3, 10)]
    ),
    "load_star_incremental": ExpectedResult(
        "response_id country_id", [(1, 1), (6, 2), (7, 4)], "employment_id IS NULL"
    ),
    "load_csv_files": ExpectedResult("response_id country", [(4, "Aland")]),
    "load_batches_all_or_nothing": ExpectedResult(
        "status countries facts", [("facts_failed", 2, 1), ("loaded", 1, 1)]
    ),
    "load_resume_after_stop": ExpectedResult(
        "rows_skipped ids_inserted ids_updated members facts salary_total",
        [(0, 0, 1, 4, 6, 165), (1, 1, 1, 6, 7, 170)],
    ),
    "publish_staged_facts": ExpectedResult(
        "response_id country_id batch_no", [(1, 2, 3)], "batch_no IS NOT NULL"
    ),
    "cluster_fact_layout": ExpectedResult(
        "lookup_value responses salary_total",
        [(None, 1, None), (0, 5, 170)],
        "access_path = 'salary_band'",
    ),
    "verify_access_paths": ExpectedResult(
        "facts pending_facts status filled_facts",
        [
            (6, 0, "in_place", 5),
            (6, 6, "missing", 5),
            (7, 0, "in_place", 4),
            (7, 2, "stale", 4),
        ],
        "access_path = 'employment_id'",
    ),
    "build_response_history": ExpectedResult(
        "version_no from_batch to_batch converted_comp_yearly",
        [(1, None, 1, 10), (2, 1, 2, 5), (3, 2, None, None)],
        "response_id = 1",
    ),
    "verify_load": ExpectedResult(
        "metric_value status",
        [(1, None), (1, None), (2, "WARNING"), (5, None), (6, "WARNING")],
    ),
    "audit_star_constraints": ExpectedResult("violations", [], "NOT passed"),
    "check_primary_keys": ExpectedResult(
        "violation row_count versions", [("duplicate_key", 2, 1), ("null_key", 1, 1)]
    ),
    "check_foreign_keys": ExpectedResult(
        "batch_no column_name missing_id first_response_id",
        [(2, "country_id", 3, None)],
    ),
    "check_column_constraints": ExpectedResult(
        "batch_no column_name violations", [(2, "response_id", 1)], "NOT passed"
    ),
    "check_dimension_members": ExpectedResult(
        "rule_name violations", [("id_unique", 2), ("name_not_null", 1)], "NOT passed"
    ),
    "check_raw_limits": ExpectedResult(
        "row_no column_name stage", [(2, "converted_comp", "facts")]
    ),
    "profile_raw_columns": ExpectedResult(
        "row_count padded_values distinct_values max_length",
        [(1, 0, 1, 5), (3, 1, 3, 5)],
        "column_name = 'country'",
    ),
    "dimension_member_usage": ExpectedResult(
        "member_name responses salaries",
        [("Aland", 5, 5), ("NA", 1, 0)],
        COUNTRY_FILTER,
    ),
    "audit_repeated_ids": ExpectedResult(
        "response_id deliveries versions winning_row_no salary_lost",
        [(1, 2, 2, 2, True)],
    ),
    "reconcile_deliveries": ExpectedResult(
        "rows_rejected rows_superseded rows_current", [(0, 1, 0), (1, 0, 2)]
    ),
    "technology_spelling_variants": ExpectedResult(
        "usual_spelling mentions", [("Python", 1), ("Python", 7)]
    ),
    "near_duplicate_groups": ExpectedResult(
        "response_id group_id group_size", [(1, 1, 2), (2, 1, 2)]
    ),
    "stream_load_star": ExpectedResult(
        "response_id country",
        [(1, "Aland"), (6, "NA"), (7, "Zed")],
        "employment_type IS NULL",
    ),
    "stream_csv_inbox": ExpectedResult(
        "status rows_read rows_skipped ids_loaded", [("loaded", 1, 0, 1)]
    ),
    "stream_daily_submissions": ExpectedResult(
        "submitted_day submissions deliveries",
        [(date(2025, 3, 3), 1, 1), (date(2025, 3, 20), 2, 2)],
    ),
    "stream_late_submissions": ExpectedResult(
        "batch_no on_time late undated", [(1, 1, 0, 0), (2, 1, 1, 1)]
    ),
    "stream_drop_repeats": ExpectedResult(
        "response_id", [("+1",), ("1",), ("7",), ("7.0",)]
    ),
    "stream_top_technologies": ExpectedResult(
        "country technology usage_count", [("Aland", "R", 2), ("Zed", "Python", 1)]
    ),
    "stream_peer_averages": ExpectedResult(
        "country respondents average_peer_salary", [("Zed", 1, 10)]
    ),
    # Five salaries are too few to flag any as an outlier.
    "stream_salary_alerts": ExpectedResult("row_no", []),
}


@pytest.fixture(scope="module")
def results(spark, pool, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("by_hand"), **TABLES)

    def run_job(job, expected):
        return collect_sorted_tuples(
            job(spark, data_dir).filter(expected.where), *expected.columns.split()
        )

    return {
        name: pool.submit(run_job, job, EXPECTED[name])
        for name, job in get_registered_jobs().items()
        if name in EXPECTED
    }


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name].rows)
