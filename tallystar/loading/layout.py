"""Cluster the fact table to enable data skipping when filtering on any foreign key or on salary.

Parquet has no indexes, but it stores min/max statistics for every column in each row group and page.
Sorting along a Z-order curve keeps those ranges narrow for all four columns at once.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.constants import constant_array, constant_dataframe
from tallystar.jobs import job
from tallystar.loading.exports import load_export
from tallystar.loading.facts import merge_queue
from tallystar.loading.setup import copy_star
from tallystar.operators.summaries import coalesce_for_summary, quantile_grid
from tallystar.schema import (
    CHANGED_SINCE_CLUSTERING,
    CURRENT_EXPORT,
    DIMENSIONS,
    FACTS,
    LONG,
    TEXT,
    TOTAL,
    schema_of,
)
from tallystar.sources.store import TableStore
from tallystar.sources.tables import read_table
from tallystar.star import get_latest_arrivals, stored_star, filter_unmerged

log = logging.getLogger(__name__)

MISSING = "missing"
STALE = "stale"
IN_PLACE = "in_place"

LOOKUP_COLUMNS = (*(dimension.key for dimension in DIMENSIONS), "converted_comp_yearly")
SALARY_BAND_WIDTH = 10_000
# Fraction of facts sampled to estimate quantiles. A poor estimate affects read performance, not correctness.
Z_ORDER_SAMPLE_FRACTION = 0.1


def _with_z_order(facts: DataFrame) -> DataFrame:
    """Add the Z-order value as ``_curve`` by interleaving the bits of the four lookup columns' quantile ranks.

    Quantile ranks weight the columns equally, regardless of cardinality or skew.
    """
    sample = coalesce_for_summary(
        facts.select(_z_order_coordinates()).sample(Z_ORDER_SAMPLE_FRACTION, seed=0)
    )
    column_quantiles = sample.agg(*map(quantile_grid, LOOKUP_COLUMNS)).first()
    z_order_df = facts.withColumn("_curve", F.lit(0))
    for coordinate, quantiles in zip(_z_order_coordinates(), column_quantiles):
        boundaries = sorted(set(quantiles or []))
        if not boundaries:
            continue
        ranks = [0, *(quantiles.index(boundary) + 1 for boundary in boundaries)]
        # Parsing binary digits as hex inserts three zero bits between them, leaving room for the other columns.
        spread_ranks = constant_array((int(f"{rank:b}", 16) for rank in ranks), LONG)
        bucketizer = Bucketizer(
            splits=[-math.inf, *boundaries, math.inf],
            inputCol="_value",
            outputCol="_bucket",
        )
        bits = F.zeroifnull(F.get(spread_ranks, F.col("_bucket").cast("int")))
        z_order_df = bucketizer.transform(z_order_df.withColumn("_value", coordinate))
        z_order_df = z_order_df.select(
            *facts.columns, (F.col("_curve") * 2 + bits).alias("_curve")
        )
    return z_order_df


def _z_order_coordinates() -> list[Column]:
    return [F.col(name).cast("double") for name in LOOKUP_COLUMNS]


def cluster_facts(store: TableStore) -> DataFrame:
    """Rewrite the fact table in Z-order and return it."""
    store.require(FACTS.name)
    merge_queue(store)
    # Include the id so range partitioning can split rows that share a Z-order value, avoiding skew.
    order = ["_curve", "response_id"]
    with store.transaction() as txn:
        txn.replace(
            FACTS,
            _with_z_order(store.read(FACTS))
            .repartitionByRange(*order)
            .sortWithinPartitions(*order),
        )
        txn.recreate(CHANGED_SINCE_CLUSTERING)
    return store.read(FACTS)


@dataclass(frozen=True)
class LayoutStatus:
    """Clustering status, with non-null counts per lookup column (``filled``) and unclustered facts (``pending``)."""

    status: str
    facts: int
    filled: dict[str, int]
    pending: int


def check_layout(store: TableStore) -> LayoutStatus:
    """Return the fact table's clustering status, logging a warning if clustering is missing or stale."""
    total, *non_null_counts = (
        stored_star(store)
        .facts.agg(F.count("*"), *map(F.count, LOOKUP_COLUMNS))
        .first()
    )
    status, pending = MISSING, total
    if store.has(CHANGED_SINCE_CLUSTERING.name):
        queued_ids = filter_unmerged(get_latest_arrivals(store)).select("response_id")
        pending = (
            store.read(CHANGED_SINCE_CLUSTERING).union(queued_ids).distinct().count()
        )
        status = STALE if pending else IN_PLACE
    if status != IN_PLACE:
        log.warning(
            "The layout of %s is %s: %d of %d facts are not clustered",
            store.location,
            status,
            pending,
            total,
        )
    return LayoutStatus(
        status, total, dict(zip(LOOKUP_COLUMNS, non_null_counts)), pending
    )


@job
def cluster_fact_layout(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Cluster a copy of the fact table and return totals per lookup value to show that no rows were lost."""
    clustered_df = cluster_facts(copy_star(spark, data_dir, out))
    salary_band = (
        F.floor(F.col("converted_comp_yearly") / SALARY_BAND_WIDTH)
        .cast("long")
        .alias("salary_band")
    )
    access_paths = [*(dimension.key for dimension in DIMENSIONS), salary_band]
    return (
        clustered_df.unpivot(
            "converted_comp_yearly", access_paths, "access_path", "lookup_value"
        )
        .groupBy("access_path", "lookup_value")
        .agg(
            F.count("*").alias("responses"),
            F.sum("converted_comp_yearly").cast(TOTAL).alias("salary_total"),
        )
    )


@job
def verify_access_paths(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report the layout status after copying the star, clustering it, loading the export and reclustering."""
    store = copy_star(spark, data_dir, out)
    stages = {"copied": check_layout(store)}
    cluster_facts(store)
    stages["arranged"] = check_layout(store)
    load_export(store, read_table(spark, data_dir, CURRENT_EXPORT))
    stages["loaded"] = check_layout(store)
    if stages["loaded"].status != IN_PLACE:
        cluster_facts(store)
    stages["restored"] = check_layout(store)
    rows = [
        (stage, column, layout.status, layout.facts, non_null_count, layout.pending)
        for stage, layout in stages.items()
        for column, non_null_count in layout.filled.items()
    ]
    schema = schema_of(
        stage=TEXT,
        access_path=TEXT,
        status=TEXT,
        facts=LONG,
        filled_facts=LONG,
        pending_facts=LONG,
    )
    return constant_dataframe(spark, rows, schema)
