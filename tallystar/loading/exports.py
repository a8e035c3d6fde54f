"""Load a full export in a single run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.jobs import job
from tallystar.loading.dimensions import add_members
from tallystar.loading.facts import upsert_facts
from tallystar.loading.runs import ValidatedRuns, LoadReport, to_facts
from tallystar.loading.setup import copy_star, create_empty_star
from tallystar.quality.verification import log_verification
from tallystar.schema import CURRENT_EXPORT, FACTS
from tallystar.sources.scratch import scratch_scope
from tallystar.sources.store import TableStore
from tallystar.sources.tables import read_table
from tallystar.star import stored_star


class EmptyInputError(ValueError):
    """Raised when an export has no rows, which is treated as a failed delivery."""


def require_rows(raw: DataFrame) -> DataFrame:
    if raw.isEmpty():
        raise EmptyInputError("The export has no rows")
    return raw


def load_export(store: TableStore, raw: DataFrame) -> LoadReport:
    """Load raw rows from any survey edition, ordered by ``row_no``, into the store's star schema.

    New dimension members are committed first. The latest row per id is then upserted atomically: if any value
    violates a constraint, no facts are written. The load is idempotent.
    """
    with scratch_scope():
        run = ValidatedRuns(require_rows(raw).withColumn("run_no", F.lit(1)))
        add_members(store, run.names())
        if run.report.succeeded:
            with store.transaction() as txn:
                upsert_facts(
                    store, txn, to_facts(stored_star(store), run.final_responses())
                )
        run.log_outcome("The export")
    log_verification(stored_star(store))
    return run.report


@job
def load_star_initial(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the current export into an empty star and return the fact table."""
    store = create_empty_star(spark, out)
    load_export(store, read_table(spark, data_dir, CURRENT_EXPORT))
    return store.read(FACTS)


@job
def load_star_incremental(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the current export into a copy of the given star and return the full fact table."""
    store = copy_star(spark, data_dir, out)
    load_export(store, read_table(spark, data_dir, CURRENT_EXPORT))
    return store.read(FACTS)
