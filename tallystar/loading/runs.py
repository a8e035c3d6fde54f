"""Validate any number of load runs in a single pass.

A *run* is the atomic unit of a load: an export, a weekly delivery or a file. Its status depends only on
its own rows, so even a million files need no loop: one aggregation validates all runs, and one shuffle
by id produces the same facts as loading them sequentially.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.cleaning.responses import (
    get_latest_responses,
    unpivot_member_names,
    build_name_length_checks,
    build_overflow_checks,
    skip_reason,
)
from tallystar.functions.conditions import any_true
from tallystar.notices import log_rows
from tallystar.operators.joins import lookup_join, coalesce_if_small
from tallystar.quality.constraints import enforce_constraints
from tallystar.schema import COUNTRY, FACTS
from tallystar.sources.scratch import materialize
from tallystar.star import Star

log = logging.getLogger(__name__)

LOADED = "loaded"
EMPTY = "empty"
DIMENSIONS_FAILED = "dimensions_failed"
FACTS_FAILED = "facts_failed"
ALREADY_LOADED = "already_loaded"
REFUSED = "refused"


@dataclass(frozen=True)
class LoadReport:
    """Load metrics. ``runs`` counts runs by status; ``rows_read`` includes failed runs but not bypassed ones."""

    runs: dict[str, int]
    rows_read: int
    rows_skipped: int
    rows_passed_over: int = 0

    @property
    def rows_processed(self) -> int:
        return self.rows_read - self.rows_skipped

    @property
    def succeeded(self) -> bool:
        """True if no run was empty, refused or rolled back."""
        return set(self.runs) <= {LOADED, ALREADY_LOADED}


class ValidatedRuns:
    """Per-run validation results for raw rows tagged with ``run_no`` and ``row_no``.

    ``outcomes`` has one row per run with its ``status``, ``rows_read`` and ``rows_skipped``. A member name that
    exceeds its dimension's length limit rejects the whole run. Any other overflow in a non-skipped row, even a
    superseded one, rejects the run's facts but not its dimension members. Runs in ``expected_runs`` that have
    no rows are marked empty, and any extra columns of ``expected_runs`` are carried into ``outcomes``.
    """

    def __init__(self, raw_df: DataFrame, expected_runs: DataFrame | None = None):
        self._raw = raw_df
        self._names = coalesce_if_small(materialize(_profile_dimension_names(raw_df)))
        outcomes = _validate_runs(self._names)
        if expected_runs is not None:
            empty_run_defaults = {"status": EMPTY, "rows_read": 0, "rows_skipped": 0}
            outcomes = expected_runs.join(outcomes, "run_no", "left").fillna(
                empty_run_defaults
            )
        self.outcomes = materialize(outcomes)
        self.report = _build_load_report(coalesce_if_small(self.outcomes))

    def names(self) -> DataFrame:
        """Return the loadable dimension member names per ``run_no``, including those from skipped rows."""
        return self._without(self._names, DIMENSIONS_FAILED)

    def loading_rows(self) -> DataFrame:
        """Return the raw rows of the runs that passed validation."""
        return self._without(self._raw, DIMENSIONS_FAILED, FACTS_FAILED)

    def final_responses(self) -> DataFrame:
        """Return the latest response for each id across valid runs, by run number and then row number."""
        return get_latest_responses(self.loading_rows(), order=["run_no", "row_no"])

    def log_outcome(self, run_label: str) -> None:
        """Log row totals and each run that was not loaded. ``run_label`` is a format string identifying a run."""
        report = self.report
        if not report.succeeded:
            failures = self.outcomes.filter(F.col("status") != LOADED).orderBy("run_no")
            log_rows(
                log, logging.WARNING, run_label + " was not loaded: {status}", failures
            )
        log.info(
            "%d rows read, %d processed, %d skipped",
            report.rows_read,
            report.rows_processed,
            report.rows_skipped,
        )

    def _without(self, df: DataFrame, *statuses: str) -> DataFrame:
        if self.report.runs.keys().isdisjoint(statuses):
            return df
        if self.report.runs.keys() <= set(statuses):
            return df.limit(0)
        excluded_runs = self.outcomes.filter(F.col("status").isin(*statuses)).select(
            "run_no"
        )
        return lookup_join(df, excluded_runs, ["run_no"], "left_anti")


def _profile_dimension_names(raw_df: DataFrame) -> DataFrame:
    """Aggregate row counts and validation flags per run and dimension member (including nulls) in one pass."""
    flagged_df = raw_df.withColumns(
        {
            "skipped": F.isnotnull(skip_reason(raw_df)),
            "overlong": any_true(build_name_length_checks(raw_df)),
            "oversized": any_true(build_overflow_checks(raw_df)),
        }
    )
    return (
        unpivot_member_names(
            flagged_df, keep=["run_no", "skipped", "overlong", "oversized"]
        )
        .groupBy("run_no", "dimension_name", "member_name")
        .agg(
            F.count("*").alias("rows_read"),
            F.count_if("skipped").alias("rows_skipped"),
            F.bool_or("overlong").alias("overlong"),
            F.bool_or(F.col("oversized") & ~F.col("skipped")).alias("oversized"),
        )
    )


def _validate_runs(member_stats: DataFrame) -> DataFrame:
    status = F.when(F.bool_or("overlong"), DIMENSIONS_FAILED).when(
        F.bool_or("oversized"), FACTS_FAILED
    )
    counts = [F.sum(name).alias(name) for name in ("rows_read", "rows_skipped")]
    single_dimension_stats = member_stats.filter(
        F.col("dimension_name") == COUNTRY.name
    )
    return single_dimension_stats.groupBy("run_no").agg(
        status.otherwise(LOADED).alias("status"), *counts
    )


def _build_load_report(outcomes: DataFrame) -> LoadReport:
    totals = [
        F.count("*").alias("runs"),
        F.sum("rows_read").alias("read"),
        F.sum("rows_skipped").alias("skipped"),
    ]
    by_status = outcomes.groupBy("status").agg(*totals).collect()
    return LoadReport(
        runs={row.status: row.runs for row in by_status},
        rows_read=sum(row.read for row in by_status),
        rows_skipped=sum(row.skipped for row in by_status),
    )


def to_facts(star: Star, responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert responses to fact rows. A constraint violation fails the write and aborts the commit."""
    return enforce_constraints(star.keyed(responses), FACTS).select(
        *FACTS.columns, *keep
    )
