"""Incrementally load the star schema from a stream of rows or whole CSV files.

Each micro-batch appends its facts to a queue (see ``loading.facts``) to avoid reading previously loaded facts.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystar.cleaning.responses import (
    get_latest_responses,
    unpivot_member_names,
    build_name_length_checks,
    build_overflow_checks,
    skip_reason,
)
from tallystar.functions.conditions import any_true
from tallystar.jobs import job
from tallystar.loading.dimensions import add_members
from tallystar.loading.facts import to_queue_rows, merge_queue, merge_queue_if_needed
from tallystar.loading.files import FILE_LABEL, check_files, file_log_entries
from tallystar.loading.runs import to_facts
from tallystar.loading.setup import open_star
from tallystar.schema import (
    CURRENT_EXPORT,
    DELIVERED_FILES,
    FILE_LOG,
    QUEUED_FACTS,
    Table,
)
from tallystar.sources.csv_exports import CsvFiles, parse_csv_contents, read_csv_files
from tallystar.sources.files import escape_glob
from tallystar.sources.scratch import materialize
from tallystar.sources.store import TableStore, Transaction
from tallystar.sources.tables import stream_file_paths, stream_table
from tallystar.star import stored_star
from tallystar.streaming.runner import process_available, start_foreach_batch

log = logging.getLogger(__name__)

REJECTED_ROWS = "rejected_rows"
OVER_LIMIT = "over_limit"


def _enqueue_facts(
    store: TableStore,
    change: Transaction,
    responses: DataFrame,
    feed: str,
    arrival_col: str,
) -> None:
    merge_queue_if_needed(store)
    change.append(
        QUEUED_FACTS,
        to_queue_rows(
            to_facts(stored_star(store), responses, keep=[arrival_col]),
            feed,
            arrival_col,
        ),
    )


def _load_rows(arriving: DataFrame, store: TableStore, change: Transaction) -> None:
    over_limit = any_true(
        build_name_length_checks(arriving) | build_overflow_checks(arriving)
    )
    raw = materialize(
        arriving.withColumn(
            "reason", F.coalesce(skip_reason(arriving), F.when(over_limit, OVER_LIMIT))
        )
    )
    add_members(
        store,
        unpivot_member_names(raw.filter(~any_true(build_name_length_checks(raw)))),
    )
    _enqueue_facts(
        store,
        change,
        get_latest_responses(raw.filter(F.isnull("reason"))),
        "rows",
        "row_no",
    )
    change.append(Table(REJECTED_ROWS, raw.schema), raw.filter(F.isnotnull("reason")))

    count_exprs = (
        F.count("*"),
        F.count("reason"),
        F.count_if(F.col("reason") == OVER_LIMIT),
    )
    total, rejected, quarantined = raw.agg(*count_exprs).first()
    counts = {
        "rows_processed": total - rejected,
        "rows_skipped": rejected - quarantined,
        "rows_set_aside": quarantined,
    }
    change.marks.update(
        {name: (store.mark(name) or 0) + count for name, count in counts.items()}
    )
    log.info("So far: %s", change.marks)


def start_star_load(
    raw: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of raw rows into the star schema, keeping each ID's highest ``row_no`` in any arrival order.

    A stream cannot roll back, so rows that exceed a limit are quarantined individually. Quarantined and skipped
    rows go to ``rejected_rows``. The store's progress markers count processed, skipped and quarantined rows.
    """
    merge_queue(open_star(raw.sparkSession, location))
    return start_foreach_batch(raw, location, "star_load", _load_rows, every)


def _load_files(csv_files: CsvFiles, store: TableStore, change: Transaction) -> None:
    files = check_files(csv_files)
    add_members(store, files.names(), first_by=["run_no"])
    _enqueue_facts(store, change, files.final_responses(), "files", "run_no")
    change.append(FILE_LOG, file_log_entries(files))
    files.log_outcome(FILE_LABEL)


def start_csv_inbox(
    files: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Load a stream of whole CSV files, each atomically. For each ID, keep the row with the highest ``file_no``."""

    def load_batch(batch_df: DataFrame, store: TableStore, change: Transaction) -> None:
        _load_files(parse_csv_contents(batch_df), store, change)

    merge_queue(open_star(files.sparkSession, location))
    return start_foreach_batch(files, location, "csv_inbox", load_batch, every)


def start_folder_watch(
    spark: SparkSession, input_dir: str, location: str, every: str | None = None
) -> StreamingQuery:
    """Watch a directory and load each CSV file once. Files are numbered by micro-batch, then by name."""

    def load_batch(batch_df: DataFrame, store: TableStore, change: Transaction) -> None:
        # Deduplicate paths: the file source repeats a micro-batch's files if any name looks like a glob pattern.
        paths = list({escape_glob(row.path) for row in batch_df.collect()})
        files_seen = store.mark("files_seen") or 0
        if paths:
            _load_files(
                read_csv_files(store.spark, paths, first_file_no=files_seen + 1),
                store,
                change,
            )
        change.marks["files_seen"] = files_seen + len(paths)

    merge_queue(open_star(spark, location))
    return start_foreach_batch(
        stream_file_paths(spark, input_dir), location, "folder_watch", load_batch, every
    )


@job
def stream_load_star(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the current export into a copy of the input star schema and return the denormalized facts."""
    location = open_star(spark, out, seed=data_dir).location
    store = process_available(
        start_star_load, stream_table(spark, data_dir, CURRENT_EXPORT), location
    )
    merge_queue(store)
    return stored_star(store).responses()


@job
def stream_csv_inbox(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the delivered CSV files as they arrive and return the load outcome of each file."""
    store = process_available(
        start_csv_inbox, stream_table(spark, data_dir, DELIVERED_FILES), out
    )
    merge_queue(store)
    return store.read(FILE_LOG).drop("file_name")
