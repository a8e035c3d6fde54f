"""Load CSV files, treating each file as a separate run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.cleaning.responses import get_accepted_responses
from tallystar.jobs import job
from tallystar.loading.dimensions import add_members
from tallystar.loading.facts import upsert_facts
from tallystar.loading.runs import ValidatedRuns, LoadReport, to_facts
from tallystar.loading.setup import create_empty_star
from tallystar.quality.verification import log_verification
from tallystar.schema import DELIVERED_FILES, FILE_LOG
from tallystar.sources.csv_exports import CsvFiles, parse_csv_contents
from tallystar.sources.scratch import materialize, scratch_scope
from tallystar.sources.store import TableStore
from tallystar.sources.tables import read_table
from tallystar.star import stored_star

FILE_LABEL = "File {run_no} ({file_name})"


def check_files(delivery: CsvFiles) -> ValidatedRuns:
    """Parse the files once and validate each as a separate run."""
    records = materialize(delivery.records).withColumnsRenamed(
        {"file_no": "run_no", "record_no": "row_no"}
    )
    return ValidatedRuns(records, delivery.files.withColumnRenamed("file_no", "run_no"))


def file_log_entries(runs: ValidatedRuns) -> DataFrame:
    accepted_df = get_accepted_responses(
        runs.loading_rows(), values=[], keep=["run_no"]
    )
    id_counts = accepted_df.groupBy("run_no").agg(
        F.count_distinct("response_id").alias("ids_loaded")
    )
    log_entries = runs.outcomes.join(id_counts, "run_no", "left").fillna(
        {"ids_loaded": 0}
    )
    return log_entries.withColumnRenamed("run_no", "file_no")


def load_files(store: TableStore, delivery: CsvFiles) -> LoadReport:
    """Load files into the star with the same result as a sequential load. A failed file does not block the others."""
    with scratch_scope():
        runs = check_files(delivery)
        add_members(store, runs.names(), first_by=["run_no"])
        with store.transaction() as txn:
            upsert_facts(
                store, txn, to_facts(stored_star(store), runs.final_responses())
            )
            txn.append(FILE_LOG, file_log_entries(runs))
        runs.log_outcome(FILE_LABEL)
    log_verification(stored_star(store))
    return runs.report


@job
def load_csv_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the delivered CSV files into an empty star and return the facts with their dimension labels."""
    store = create_empty_star(spark, out)
    load_files(store, parse_csv_contents(read_table(spark, data_dir, DELIVERED_FILES)))
    return stored_star(store).responses()
