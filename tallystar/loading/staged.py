"""Validate and publish externally staged facts."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.jobs import job
from tallystar.loading.facts import upsert_facts
from tallystar.loading.setup import copy_star
from tallystar.notices import log_rows
from tallystar.operators.joins import lookup_join
from tallystar.operators.latest import latest_per_key
from tallystar.quality.constraints import audit_constraints
from tallystar.schema import FACTS, INT, LONG, STAGED_FACTS, TEXT, Table, schema_of
from tallystar.sources.scratch import scratch_scope
from tallystar.sources.store import TableStore
from tallystar.sources.tables import read_table
from tallystar.star import stored_star

log = logging.getLogger(__name__)

# The fact table plus each row's source batch_no, which is null for rows written by other loads.
PUBLISHED_FACTS = replace(
    FACTS, schema=StructType([*FACTS.schema, *schema_of(batch_no=INT)])
)
QUARANTINED_BATCHES = Table(
    "held_back_batches",
    schema_of(batch_no=INT, column_name=TEXT, rule_name=TEXT, violations=LONG),
    comment="The rules that kept staged batches out of the last publication",
)


@scratch_scope()
def publish(store: TableStore, staged: DataFrame) -> DataFrame:
    """Upsert valid batches, deduplicating ids by highest ``batch_no``, and return the constraint violations."""
    audit_results = audit_constraints(staged, ["batch_no"], FACTS, stored_star(store))
    quarantined_df = store.save(
        QUARANTINED_BATCHES, audit_results.filter(F.col("violations") > 0)
    )
    template = "Batch {batch_no} is held back: {violations} rows break {rule_name} on {column_name}"
    log_rows(
        log,
        logging.WARNING,
        template,
        quarantined_df.orderBy(*QUARANTINED_BATCHES.columns),
    )
    valid_df = lookup_join(staged, quarantined_df, ["batch_no"], "left_anti")
    with store.transaction() as txn:
        upsert_facts(
            store,
            txn,
            latest_per_key(valid_df, FACTS.key, ["batch_no"]),
            PUBLISHED_FACTS,
        )
    return quarantined_df


@job
def publish_staged_facts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Copy the star schema and upsert the staged batches that satisfy every constraint into its fact table."""
    store = copy_star(spark, data_dir, out)
    publish(store, read_table(spark, data_dir, STAGED_FACTS))
    return store.read(PUBLISHED_FACTS)
