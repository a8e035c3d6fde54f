"""Tests that streaming results are independent of micro-batch boundaries, input order and restarts."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallystar.loading.setup import copy_star
from tallystar.schema import (
    CURRENT_EXPORT,
    DELIVERED_FILES,
    FACTS,
    FILE_LOG,
    STAR_TABLES,
)
from tallystar.sources.store import TableStore
from tallystar.sources.tables import TRIGGER_SETTING, stream_table
from tallystar.star import stored_star
from tallystar.streaming import loads, reports, submissions
from tests.awkward import edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    make_raw_rows,
    collect_sorted_tuples,
    write_tables,
)

STREAMING_JOBS = [
    loads.stream_load_star,
    loads.stream_csv_inbox,
    reports.stream_peer_averages,
    reports.stream_salary_alerts,
    reports.stream_top_technologies,
    submissions.stream_daily_submissions,
    submissions.stream_drop_repeats,
    submissions.stream_late_submissions,
]


def append_parquet_file(data_dir: Path, table, rows) -> None:
    folder = data_dir / f"{table.name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table.schema, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )


def delete_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    (commits_dir,) = output_dir.glob("_streams/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_in_pieces(spark, job, tables, folder: Path):
    """Run the job on three input chunks, restarting for each and simulating one crash to replay a micro-batch."""
    source = DELIVERED_FILES if job is loads.stream_csv_inbox else CURRENT_EXPORT
    rows = list(tables[source.name])
    if job is not submissions.stream_late_submissions:
        Random(2).shuffle(rows)
    for table in STAR_TABLES:
        append_parquet_file(folder / "in", table, tables[table.name])
    for chunk_index in range(3):
        append_parquet_file(
            folder / "in",
            source,
            rows[len(rows) * chunk_index // 3 : len(rows) * (chunk_index + 1) // 3],
        )
        if chunk_index == 2:
            delete_last_commit(folder / "out")
        result_df = job(spark, str(folder / "in"), str(folder / "out"))
    return result_df, TableStore(spark, str(folder / "out"))


@pytest.fixture(scope="module")
def tables():
    return edge_case_tables(oversized_export=True)


@pytest.fixture(scope="module")
def runs(spark, pool, tables, tmp_path_factory):
    return {
        job: pool.submit(
            run_in_pieces, spark, job, tables, tmp_path_factory.mktemp("stream")
        )
        for job in STREAMING_JOBS
    }


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_chunked_stream_with_restarts_matches_batch_sql(runs, tables, tmp_path, job):
    result_df, _ = runs[job].result()
    assert_matches_sql(result_df, job.__name__, write_tables(tmp_path, **tables))


def test_stream_counts_each_row_once_and_stores_rejected_rows(runs, tables):
    _, store = runs[loads.stream_load_star].result()
    processed, skipped, quarantined = (
        store.mark(f"rows_{status}") for status in ("processed", "skipped", "set_aside")
    )
    rejected_rows = collect_sorted_tuples(
        store.read(store.describe(loads.REJECTED_ROWS)), "row_no", "reason"
    )
    assert processed + skipped + quarantined == len(tables[CURRENT_EXPORT.name])
    assert len(dict(rejected_rows)) == len(rejected_rows) == skipped + quarantined
    assert (
        sum(reason == loads.OVER_LIMIT for _, reason in rejected_rows)
        == quarantined
        == 3
    )


def test_micro_batch_is_immediately_visible_without_rewriting_facts(
    spark, small_dir, tmp_path
):
    store = copy_star(spark, small_dir)
    append_parquet_file(tmp_path, CURRENT_EXPORT, make_raw_rows({"response_id": "-5"}))
    loads.start_star_load(
        stream_table(spark, str(tmp_path), CURRENT_EXPORT), store.location
    ).awaitTermination()
    reopened_store = TableStore(spark, store.location)
    assert reopened_store.parts(FACTS.name) == store.parts(FACTS.name)
    assert collect_sorted_tuples(
        stored_star(reopened_store).facts.exceptAll(store.read(FACTS)), "response_id"
    ) == [(-5,)]


def sent(batch_no, day):
    return {
        "batch_no": batch_no,
        "submitted_at": datetime(2025, 3, day),
        "response_id": str(day),
    }


def test_out_of_order_backlog_uses_bounded_micro_batches_and_stores_late_rows(
    spark, tmp_path
):
    session = spark.newSession()
    output_dir = str(tmp_path / "out")
    session.conf.set(TRIGGER_SETTING, "1")
    for rows in ([sent(2, 12), sent(2, 13)], [sent(1, 20)]):
        append_parquet_file(tmp_path / "in", CURRENT_EXPORT, make_raw_rows(*rows))
    counts_df = submissions.stream_late_submissions(
        session, str(tmp_path / "in"), output_dir
    )
    assert collect_sorted_tuples(counts_df, "batch_no", "on_time", "late") == [
        (1, 1, 0),
        (2, 1, 1),
    ]
    store = TableStore(spark, output_dir)
    assert store.mark(submissions.TIMELINESS.name) == 1
    assert collect_sorted_tuples(
        store.read(submissions.LATE_ROWS), "batch_no", "response_id", "country"
    ) == [(2, "12", "Aland")]


def test_rejects_delivery_that_would_change_applied_watermark(spark, tmp_path):
    append_parquet_file(tmp_path / "in", CURRENT_EXPORT, make_raw_rows(sent(2, 12)))
    submissions.stream_late_submissions(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    append_parquet_file(tmp_path / "in", CURRENT_EXPORT, make_raw_rows(sent(1, 20)))
    raw_df = stream_table(spark, str(tmp_path / "in"), CURRENT_EXPORT)
    with pytest.raises(StreamingQueryException, match="arrived after delivery 2"):
        submissions.start_late_submissions(
            raw_df, str(tmp_path / "out")
        ).awaitTermination()


def test_folder_watch_loads_each_file_once_in_arrival_order(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output_dir = str(tmp_path / "star")
    inbox.mkdir()
    file_batches = [
        {
            "z [1].csv": "ResponseId,Country\n1,Old\n2,Old\n",
            "bad.csv": "ResponseId,Country,YearsCode\n3,Old,1e9\n",
        },
        {"a.csv": "Country,ResponseID\nNew,2\n", "header.csv": "Country\n"},
    ]
    for files in file_batches:
        for name, content in files.items():
            (inbox / name).write_text(content)
        loads.start_folder_watch(spark, str(inbox), output_dir).awaitTermination()
    store = TableStore(spark, output_dir)
    assert collect_sorted_tuples(
        stored_star(store).responses(), "response_id", "country"
    ) == [(1, "Old"), (2, "New")]
    statuses = collect_sorted_tuples(store.read(FILE_LOG), "file_no", "status")
    assert statuses == [(1, "facts_failed"), (2, "loaded"), (3, "loaded"), (4, "empty")]
