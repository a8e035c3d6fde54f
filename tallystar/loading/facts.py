"""Upsert into the fact table.

A regular load is copy-on-write, so the table is always plain Parquet. For a stream or a series of batches, that would
rewrite the table too often. These append their changes to a merge-on-read queue instead, which readers of the star
see immediately. The queue is merged into the fact table when the load ends or the queue outgrows the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.joins import is_empty
from tallystar.schema import (
    CHANGED_SINCE_CLUSTERING,
    FACTS,
    MERGED_ARRIVALS,
    QUEUED_FACTS,
    Table,
)
from tallystar.sources.scratch import materialize, scratch_scope
from tallystar.sources.sizes import file_bytes
from tallystar.sources.store import TableStore, Transaction
from tallystar.star import get_latest_arrivals, filter_unmerged


def upsert_facts(
    store: TableStore, txn: Transaction, facts: DataFrame, table: Table = FACTS
) -> None:
    """Upsert facts, which must be unique by id. ``table`` may declare additional columns to store."""
    merge_queue(store)
    _merge(store, txn, facts.select(*table.columns), table)


def to_queue_rows(facts: DataFrame, feed: str, arrival_col: str) -> DataFrame:
    """Convert facts to queue rows. For each ``feed`` and id, the highest ``arrival_col`` value ever received wins."""
    return facts.withColumns({"feed": F.lit(feed), "arrival": F.col(arrival_col)})


def merge_queue(store: TableStore) -> None:
    """Merge queued changes into the fact table, recording their arrivals so older changes cannot overwrite them."""
    if not store.has(QUEUED_FACTS.name):
        return
    with scratch_scope(), store.transaction() as txn:
        latest_arrivals = materialize(get_latest_arrivals(store))
        _merge(store, txn, filter_unmerged(latest_arrivals), FACTS)
        txn.replace(MERGED_ARRIVALS, latest_arrivals)
        txn.drop(QUEUED_FACTS.name)


def merge_queue_if_needed(store: TableStore) -> None:
    """Merge the queue once it is at least as large as the fact table, which bounds write amplification."""
    if file_bytes(store.read(QUEUED_FACTS)) >= file_bytes(store.read(FACTS)):
        merge_queue(store)


def _merge(store: TableStore, txn: Transaction, facts: DataFrame, table: Table) -> None:
    if not store.parts(FACTS.name):
        txn.replace(table, facts)
    elif not is_empty(facts := materialize(facts)):
        txn.upsert(table, facts)
        if store.has(CHANGED_SINCE_CLUSTERING.name):
            txn.append(CHANGED_SINCE_CLUSTERING, facts)
