"""Resumable, sequential loading of weekly delivery batches, tracked in a delivery log.

Spark stages all pending batches in a fixed number of passes, regardless of how many there are. The batches are
then committed in order, with two commits each: first the new dimension members, then the facts together with
the log entry. A batch is complete if and only if the log contains its number and the digest of its rows.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.cleaning.responses import get_latest_responses
from tallystar.jobs import job
from tallystar.loading.dimensions import build_new_members
from tallystar.loading.facts import to_queue_rows, merge_queue
from tallystar.loading.runs import (
    ALREADY_LOADED,
    LOADED,
    REFUSED,
    ValidatedRuns,
    LoadReport,
    to_facts,
)
from tallystar.loading.setup import copy_star, create_empty_star
from tallystar.notices import log_rows
from tallystar.operators.joins import lookup_join
from tallystar.parallel import map_concurrently
from tallystar.schema import (
    COUNTRY,
    CURRENT_EXPORT,
    DELIVERY_LOG,
    DEVELOPER_TYPE,
    DIMENSIONS,
    EMPLOYMENT,
    LEGACY_EXPORT,
    QUEUED_FACTS,
)
from tallystar.sources.scratch import materialize, scratch_scope
from tallystar.sources.store import PreparedParts, TableStore
from tallystar.sources.tables import read_table
from tallystar.star import Star, stored_star

log = logging.getLogger(__name__)

_SIZE_COLUMNS = {
    COUNTRY: "countries",
    EMPLOYMENT: "employments",
    DEVELOPER_TYPE: "developer_types",
}


@scratch_scope()
def load_deliveries(
    store: TableStore,
    raw: DataFrame,
    should_stop: Callable[[int], bool] = lambda batch_no: False,
) -> LoadReport | None:
    """Load every pending ``batch_no`` in ascending order, each on an all-or-nothing basis.

    Completed batches are skipped and reported with their status. A rolled-back batch can be loaded once corrected.
    A batch numbered at or below the highest loaded batch is rejected, since it could overwrite newer facts.
    ``should_stop`` is called between each batch's two commits. A stopped load returns ``None``.
    """
    merge_queue(store)
    batches = _classify_batches(raw, store.read(DELIVERY_LOG))
    skipped = batches.filter(F.isnotnull("status"))
    log_rows(
        log,
        logging.WARNING,
        "Delivery {run_no} with {rows} rows is passed over: {status}",
        skipped,
    )
    pending = batches.filter(F.isnull("status")).select("run_no", "digest")
    runs = ValidatedRuns(
        lookup_join(
            raw.withColumn("run_no", F.col("batch_no")),
            pending,
            ["run_no"],
            "left_semi",
        ),
        pending,
    )
    members, facts, log_entries = _stage_runs(store, runs)
    for batch_no in sorted(log_entries.parts):
        _commit(store, batch_no, *members)
        if should_stop(batch_no):
            log.warning("Stopped before the facts of delivery %d", batch_no)
            return None
        _commit(store, batch_no, facts, log_entries)
    merge_queue(store)
    runs.log_outcome("Delivery {run_no}")
    skipped_counts = (
        skipped.groupBy("status")
        .agg(F.count("*").alias("runs"), F.sum("rows").alias("rows"))
        .collect()
    )
    status_counts = Counter(runs.report.runs) + Counter(
        {row.status: row.runs for row in skipped_counts}
    )
    return replace(
        runs.report,
        runs=dict(status_counts),
        rows_passed_over=sum(row.rows for row in skipped_counts),
    )


def _classify_batches(raw: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Return the ``run_no``, ``rows``, ``digest`` and ``status`` of each batch. Pending batches have a null status."""
    digest = F.pmod(F.sum(F.xxhash64("*").cast("decimal(38,0)")), F.lit(2**62)).cast(
        "long"
    )
    batches = raw.groupBy("batch_no").agg(
        F.count("*").alias("rows"), digest.alias("digest")
    )
    high_watermark = (
        delivery_log.filter(F.col("status") == LOADED).agg(F.max("batch_no")).first()[0]
    )
    refused_status = F.when(
        F.isnull("batch_no") | (F.col("batch_no") <= high_watermark), REFUSED
    )
    status = F.when(F.col("status") == LOADED, ALREADY_LOADED).otherwise(
        F.coalesce("status", refused_status)
    )
    joined_df = batches.join(delivery_log, ["batch_no", "digest"], "left")
    return materialize(
        joined_df.select(
            F.col("batch_no").alias("run_no"), "rows", "digest", status.alias("status")
        )
    )


def _commit(store: TableStore, batch_no: int, *staged_tables: PreparedParts) -> None:
    with store.transaction() as txn:
        for staged in staged_tables:
            staged.append_to(txn, batch_no)


def _stage_runs(
    store: TableStore, runs: ValidatedRuns
) -> tuple[list[PreparedParts], PreparedParts, PreparedParts]:
    """Stage each run's new dimension members, facts and log entry without committing them."""
    star = stored_star(store)
    new_members = build_new_members(star, runs.names(), first_by=["run_no"])
    members = map_concurrently(
        store.spark,
        lambda d: store.prepare(d.table, new_members[d], "run_no"),
        DIMENSIONS,
    )
    staged_rows = {staged.table.name: staged.rows for staged in members}
    extended_star = Star(
        lambda table: star.table(table).unionByName(
            staged_rows[table.name].drop("run_no")
        )
    )

    latest_responses = get_latest_responses(runs.loading_rows(), within=["run_no"])
    queue_rows = to_queue_rows(
        to_facts(extended_star, latest_responses, keep=["run_no"]),
        "deliveries",
        "run_no",
    )
    facts = store.prepare(QUEUED_FACTS, queue_rows, "run_no")

    log_entries = runs.outcomes.join(
        _compute_run_metrics(star, staged_rows, facts.rows, runs.outcomes), "run_no"
    )
    return (
        members,
        facts,
        store.prepare(
            DELIVERY_LOG, log_entries.withColumn("batch_no", F.col("run_no")), "run_no"
        ),
    )


def _compute_run_metrics(
    star: Star, members: Mapping[str, DataFrame], facts: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compute each run's insert and update counts and the star's running totals after that run.

    Existing data is included as a baseline run with a null ``run_no``, which sorts first.
    """
    salary = F.coalesce("converted_comp_yearly", F.expr("0BD")).alias("salary")
    baseline = star.facts.select(
        F.lit(None).cast("int").alias("run_no"), "response_id", salary
    )
    # An id has at most one row per run.
    previous_salary = F.lag("salary").over(
        Window.partitionBy("response_id").orderBy("run_no")
    )
    history = baseline.union(facts.select("run_no", "response_id", salary)).withColumn(
        "replaced", previous_salary
    )
    deltas = [
        runs.select("run_no"),
        history.select(
            "run_no",
            F.isnull("replaced").cast("int").alias("facts"),
            F.isnotnull("replaced").cast("int").alias("ids_updated"),
            (F.col("salary") - F.zeroifnull("replaced")).alias("salary_total"),
        ),
    ]
    for dimension, size_col in _SIZE_COLUMNS.items():
        deltas.append(star.members(dimension).select(F.lit(1).alias(size_col)))
        deltas.append(
            members[dimension.table.name].select("run_no", F.lit(1).alias(size_col))
        )

    total_cols = [*_SIZE_COLUMNS.values(), "facts", "salary_total"]
    per_run = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            deltas,
        )
        .groupBy("run_no")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("ids_updated", *total_cols)
            )
        )
    )
    # An unpartitioned window is safe here because there is only one row per run.
    running_totals = [
        F.sum(name).over(Window.orderBy("run_no")).alias(name) for name in total_cols
    ]
    return per_run.select(
        "run_no", F.col("facts").alias("ids_inserted"), "ids_updated", *running_totals
    )


@job
def load_batches_all_or_nothing(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the legacy export into a new star batch by batch, and report which batches were rolled back."""
    store = create_empty_star(spark, out)
    load_deliveries(store, read_table(spark, data_dir, LEGACY_EXPORT))
    return store.read(DELIVERY_LOG).drop(
        "digest", "ids_inserted", "ids_updated", "salary_total"
    )


@job
def load_resume_after_stop(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Simulate a restart: load into a copy of the star, stop during the second batch, then resume with all batches.

    The resumed load relies only on committed state. The final log matches that of an uninterrupted load.
    """
    raw = read_table(spark, data_dir, CURRENT_EXPORT)
    batch_nos = [
        row.batch_no
        for row in raw.select("batch_no").distinct().orderBy("batch_no").take(2)
    ]
    store = copy_star(spark, data_dir, out)
    load_deliveries(
        store,
        raw.filter(F.col("batch_no").isin(batch_nos)),
        lambda batch_no: batch_no == batch_nos[-1],
    )

    resumed_store = TableStore(spark, store.location)
    load_deliveries(resumed_store, raw)
    return resumed_store.read(DELIVERY_LOG).select(
        "batch_no",
        "rows_read",
        "rows_skipped",
        "ids_inserted",
        "ids_updated",
        sum(F.col(size_col) for size_col in _SIZE_COLUMNS.values()).alias("members"),
        "facts",
        "salary_total",
    )
