"""Tests for table state after successful, repeated, rolled-back and interrupted loads."""

from __future__ import annotations

import logging
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallystar.analytics.peer_averages import apply_export, initialize_peer_averages
from tallystar.cleaning.responses import clean
from tallystar.cleaning.rows import quarantine_rejected_rows
from tallystar.jobs import get_registered_jobs
from tallystar.loading.deliveries import load_deliveries
from tallystar.loading.exports import EmptyInputError, load_export
from tallystar.loading.history import (
    extend_history,
    responses_as_of,
    initialize_history,
)
from tallystar.loading.layout import LOOKUP_COLUMNS, check_layout, cluster_facts
from tallystar.loading.merging import merge_dimension_members
from tallystar.loading.runs import LoadReport, to_facts
from tallystar.loading.setup import copy_star, create_star_schema, open_star
from tallystar.loading.staged import QUARANTINED_BATCHES, publish_staged_facts
from tallystar.plans.execution import execute, recording
from tallystar.quality.verification import verify_load
from tallystar.schema import (
    COUNTRY,
    CURRENT_EXPORT,
    DELIVERY_LOG,
    DEVELOPER_TYPE,
    FACTS,
    STAR_TABLES,
)
from tallystar.sources.store import MissingTableError, TableStore
from tallystar.sources.tables import read_table
from tallystar.star import read_star, stored_star
from tests.support import (
    assert_matches_sql,
    create_raw_dataframe,
    collect_sorted_tuples,
    write_tables,
)

FULL_LOAD_JOBS = [
    "build_dimensions",
    "cluster_fact_layout",
    "load_batches_all_or_nothing",
    "load_csv_files",
    "load_star_initial",
    "republish_reports",
]


def salaries(store):
    return collect_sorted_tuples(
        stored_star(store).responses(),
        "response_id",
        "country",
        "converted_comp_yearly",
    )


def test_load_upserts_facts_idempotently_and_preserves_surrogate_keys(spark, caplog):
    store = open_star(spark)
    load_export(
        store,
        create_raw_dataframe(
            spark,
            {"response_id": "5", "country": "Zed", "converted_comp_yearly": "$1,000"},
        ),
    )
    updates_df = create_raw_dataframe(
        spark,
        {"response_id": "+5", "converted_comp_yearly": "2"},
        {"response_id": "005", "country": " Zed"},
        {"response_id": "6", "converted_comp_yearly": "1e3"},
        {"response_id": "6", "country": "", "dev_type": "Never stored as a fact"},
    )
    for _ in range(2):
        with caplog.at_level(logging.INFO, "tallystar"):
            assert load_export(store, updates_df) == LoadReport(
                {"loaded": 1}, rows_read=4, rows_skipped=1
            )
        assert salaries(store) == [(5, "Zed", None), (6, "Aland", Decimal(1000))]
        assert collect_sorted_tuples(store.read(COUNTRY.table)) == [
            (1, "Zed"),
            (2, "Aland"),
        ]
        assert collect_sorted_tuples(store.read(DEVELOPER_TYPE.table)) == [
            (1, "Never stored as a fact")
        ]
    assert "4 rows read, 3 processed, 1 skipped" in caplog.text
    assert "more than 50000 are expected" in caplog.text


@pytest.mark.parametrize(
    "fault, status, countries",
    [
        ({"years_code": "1e8"}, "facts_failed", 1),
        ({"employment": "e" * 256}, "dimensions_failed", 0),
    ],
)
def test_oversized_value_rolls_back_all_facts_even_if_superseded(
    spark, fault, status, countries
):
    store = open_star(spark)
    report = load_export(
        store,
        create_raw_dataframe(
            spark, {"response_id": "1", **fault}, {"response_id": "1"}
        ),
    )
    assert (report.runs, report.succeeded) == ({status: 1}, False)
    assert (store.read(FACTS).count(), store.read(COUNTRY.table).count()) == (
        0,
        countries,
    )


def test_empty_export_is_rejected(spark):
    with pytest.raises(EmptyInputError):
        load_export(open_star(spark), create_raw_dataframe(spark))


def test_fact_with_unknown_country_violates_not_null_constraint(spark):
    with pytest.raises(PySparkException, match="country_id breaks the rule not_null"):
        to_facts(
            stored_star(open_star(spark)),
            clean(create_raw_dataframe(spark, {"response_id": "1"})),
        ).collect()


def test_load_interrupted_between_commits_exposes_no_partial_facts_and_resumes(
    spark, tmp_path
):
    raw_df = create_raw_dataframe(
        spark,
        {"batch_no": 1, "response_id": "1", "country": "Mid"},
        {"batch_no": 2, "response_id": "1", "country": "Zed"},
        {"batch_no": 2, "response_id": "2", "country": "Zed"},
        {"batch_no": 3, "response_id": "3", "country": "Aland"},
    )
    assert (
        load_deliveries(
            open_star(spark, str(tmp_path)),
            raw_df,
            should_stop=lambda batch_no: batch_no == 2,
        )
        is None
    )
    store = TableStore(spark, str(tmp_path))
    assert salaries(store) == [(1, "Mid", None)]
    assert collect_sorted_tuples(store.read(COUNTRY.table)) == [(1, "Mid"), (2, "Zed")]

    assert load_deliveries(store, raw_df).rows_read == 3
    assert salaries(store) == [(1, "Zed", None), (2, "Zed", None), (3, "Aland", None)]
    assert collect_sorted_tuples(store.read(COUNTRY.table)) == [
        (1, "Mid"),
        (2, "Zed"),
        (3, "Aland"),
    ]
    log_entries = collect_sorted_tuples(
        store.read(DELIVERY_LOG),
        "batch_no",
        "ids_inserted",
        "ids_updated",
        "countries",
        "facts",
    )
    assert log_entries == [(1, 1, 0, 1, 1), (2, 1, 1, 2, 2), (3, 1, 0, 3, 3)]


def test_recreating_star_schema_drops_old_data_and_preserves_comments(
    spark, small_dir, awkward_dir, tmp_path
):
    create_star_schema(spark, small_dir, str(tmp_path))
    assert_matches_sql(
        create_star_schema(spark, awkward_dir, str(tmp_path)),
        "create_star_schema",
        awkward_dir,
    )
    store = TableStore(spark, str(tmp_path))
    assert [store.describe(table.name) for table in STAR_TABLES] == list(STAR_TABLES)
    assert spark.read.parquet(*store.parts(FACTS.name)).schema == FACTS.schema


def test_verification_fails_when_tables_are_missing(spark, tmp_path):
    with pytest.raises(MissingTableError):
        verify_load(spark, str(tmp_path))


def test_publish_staged_facts_is_idempotent_and_records_constraint_violations(
    spark, awkward_dir, tmp_path
):
    publish_staged_facts(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        publish_staged_facts(spark, awkward_dir, str(tmp_path)),
        "publish_staged_facts",
        awkward_dir,
    )
    violations = collect_sorted_tuples(
        TableStore(spark, str(tmp_path))
        .read(QUARANTINED_BATCHES)
        .filter("batch_no IN (0, 2, 4, 8)")
    )
    assert violations == [
        (2, "response_id", "unique", 2),
        (4, "country_id", "foreign_key", 1),
        (4, "dev_type_id", "foreign_key", 1),
        (4, "response_id", "not_null", 1),
    ]


def test_quarantine_preserves_original_rows(spark, awkward_dir, tmp_path):
    rejected_df = quarantine_rejected_rows(spark, awkward_dir, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    quarantined_rows = collect_sorted_tuples(
        store.read(store.describe("quarantine")), *CURRENT_EXPORT.columns
    )
    assert len(quarantined_rows) == rejected_df.count() > 0
    assert set(quarantined_rows) <= set(
        collect_sorted_tuples(spark.read.parquet(f"{awkward_dir}/survey_rows.parquet"))
    )


@pytest.fixture(scope="module")
def second_runs(spark, pool, small_dir, awkward_dir, tmp_path_factory):
    def run_twice(name, output_dir):
        get_registered_jobs()[name](spark, small_dir, str(output_dir))
        return (
            get_registered_jobs()[name](spark, awkward_dir, str(output_dir)),
            output_dir,
        )

    return {
        name: pool.submit(run_twice, name, tmp_path_factory.mktemp("out"))
        for name in FULL_LOAD_JOBS
    }


@pytest.mark.parametrize("name", FULL_LOAD_JOBS)
def test_full_load_rerun_overwrites_previous_output(second_runs, awkward_dir, name):
    result_df, output_dir = second_runs[name].result()
    assert_matches_sql(result_df, name, awkward_dir)
    assert len(list(output_dir.glob(f"{FACTS.name}/*"))) <= 1


def test_copied_star_is_unaffected_by_source_changes(spark, tmp_path):
    store = copy_star(spark, write_tables(tmp_path, fact_responses=[(1, 7), (2, 7)]))
    write_tables(tmp_path)
    assert collect_sorted_tuples(store.read(FACTS), "response_id") == [(1,), (2,)]


def test_load_scans_export_once(spark, small_dir):
    with recording() as steps:
        load_export(open_star(spark), read_table(spark, small_dir, CURRENT_EXPORT))
    assert sum(CURRENT_EXPORT.name in step.plan for step in steps) == 1


def test_load_accepts_corrected_batch_and_rejects_late_or_modified_batch(spark):
    store = open_star(spark)

    def load_batch(batch_no, salary):
        row = {
            "batch_no": batch_no,
            "response_id": "1",
            "converted_comp_yearly": salary,
        }
        report = load_deliveries(store, create_raw_dataframe(spark, row))
        return *report.runs, report.succeeded, report.rows_passed_over

    assert [load_batch(2, "1e13"), load_batch(2, "1e13")] == [
        ("facts_failed", False, 0),
        ("facts_failed", False, 1),
    ]
    assert [load_batch(2, "5"), load_batch(2, "5")] == [
        ("loaded", True, 0),
        ("already_loaded", True, 1),
    ]
    assert load_batch(1, "4") == load_batch(2, "6") == ("refused", False, 1)
    assert salaries(store) == [(1, "Aland", Decimal(5))]
    assert collect_sorted_tuples(store.read(DELIVERY_LOG), "batch_no", "status") == [
        (2, "facts_failed"),
        (2, "loaded"),
    ]


def test_clustering_reduces_rows_scanned_for_every_lookup_column(spark):
    session, num_rows = spark.newSession(), 40_000
    session.conf.set("parquet.page.row.count.limit", "100")
    store = open_star(session)
    key_columns = {
        name: F.pmod(F.xxhash64("response_id", F.lit(name)), F.lit(256))
        for name in LOOKUP_COLUMNS
    }
    store.save(
        FACTS, session.range(num_rows).toDF("response_id").withColumns(key_columns)
    )

    def measure_lookups():
        runs = [
            execute(store.read(FACTS).filter(F.col(name) == 100))
            for name in LOOKUP_COLUMNS
        ]
        return [run.row_count for run in runs], [run.scanned("rows") for run in runs]

    matched_before, scanned_before = measure_lookups()
    cluster_facts(store)
    matched_after, scanned_after = measure_lookups()
    assert (
        matched_after == matched_before
        and min(scanned_before) > 0.9 * num_rows
        and max(scanned_after) < 0.5 * num_rows
    )


def test_layout_is_stale_after_load_until_reclustered(spark, tmp_path, caplog):
    store = copy_star(
        spark,
        write_tables(
            tmp_path, dim_country=[(7, "Aland")], fact_responses=[(1, 7), (2, 7)]
        ),
    )
    cluster_facts(store)
    for _ in range(2):
        load_export(
            store,
            create_raw_dataframe(spark, {"response_id": "2"}, {"response_id": "3"}),
        )
    layout = check_layout(TableStore(spark, store.location))
    assert (layout.status, layout.facts, layout.pending) == ("stale", 3, 2)
    assert "is stale: 2 of 3 facts" in caplog.text
    cluster_facts(store)
    assert check_layout(store).status == "in_place"


def test_spelling_variants_merge_idempotently_into_member_with_most_facts(
    spark, tmp_path
):
    countries = [
        (1, "ÅLAND"),
        (2, "A\u030aland\u2003"),
        (3, "Aland"),
        (4, "zed"),
        (5, "Zed"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        dim_country=countries,
        fact_responses=[(1, 1), (2, 2), (3, 2), (4, 99)],
    )
    output_dir = str(tmp_path / "out")
    columns = "member_id", "surviving_id", "facts_before", "facts_after"
    first_result = collect_sorted_tuples(
        merge_dimension_members(spark, data_dir, output_dir), *columns
    )
    assert first_result == [
        (1, 2, 1, 0),
        (2, 2, 2, 3),
        (3, 3, 0, 0),
        (4, 4, 0, 0),
        (5, 4, 0, 0),
    ]
    assert collect_sorted_tuples(
        merge_dimension_members(spark, output_dir, output_dir), *columns
    ) == [(2, 2, 3, 3), (3, 3, 0, 0), (4, 4, 0, 0)]
    assert collect_sorted_tuples(
        read_star(spark, output_dir).facts, "response_id", "country_id"
    ) == [(1, 2), (2, 2), (3, 2), (4, 99)]


def test_history_adds_version_only_when_values_change(spark, tmp_path):
    store = TableStore(spark)
    initialize_history(
        store,
        read_star(
            spark,
            write_tables(tmp_path, dim_country=[(7, "Aland")], fact_responses=[(1, 7)]),
        ),
    )

    def apply_updates(*updates):
        rows = (
            {"batch_no": batch_no, "response_id": "1", "country": country}
            for batch_no, country in updates
        )
        return extend_history(store, create_raw_dataframe(spark, *rows))

    apply_updates((1, "Aland"), (2, "Mid"), (2, "Zed"))
    for _ in range(2):
        history_df = apply_updates((3, "Aland"))
        versions = collect_sorted_tuples(
            history_df, "version_no", "from_batch", "to_batch", "country"
        )
        assert versions == [
            (1, None, 2, "Aland"),
            (2, 2, 3, "Zed"),
            (3, 3, None, "Aland"),
        ]
    assert collect_sorted_tuples(responses_as_of(history_df, 2), "country") == [
        ("Zed",)
    ]
    with pytest.raises(ValueError, match="Delivery 2"):
        apply_updates((2, "Late"))


def test_applying_export_to_peer_averages_is_idempotent(spark, awkward_dir):
    store = TableStore(spark)
    star = read_star(spark, awkward_dir)
    initial_averages = collect_sorted_tuples(initialize_peer_averages(store, star))
    first_result, second_result = (
        collect_sorted_tuples(
            apply_export(store, star, read_table(spark, awkward_dir, CURRENT_EXPORT))
        )
        for _ in range(2)
    )
    assert initial_averages != first_result == second_result
