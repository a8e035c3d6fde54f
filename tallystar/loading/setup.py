"""Initialize a star schema in a store: create an empty one, copy another, or open the existing one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.jobs import job
from tallystar.schema import FACTS, LOAD_TRACKING_TABLES, STAR_TABLES, Table
from tallystar.sources.store import TableStore
from tallystar.star import Star, read_star


def recreate_star(store: TableStore, source_star: Star | None = None) -> TableStore:
    """Atomically drop the load tracking tables and recreate the four star tables, from ``source_star`` if given."""
    with store.transaction() as txn:
        txn.drop(*(table.name for table in LOAD_TRACKING_TABLES))
        for table in STAR_TABLES:
            txn.recreate(table)
            if source_star:
                txn.append(table, source_star.table(table))
    return store


def create_empty_star(spark: SparkSession, location: str | None = None) -> TableStore:
    """Return a store with empty star tables, replacing any existing ones."""
    return recreate_star(TableStore(spark, location))


def copy_star(
    spark: SparkSession, source: str, location: str | None = None
) -> TableStore:
    """Return a store with a deep copy of the star tables at ``source``, replacing any existing ones."""
    return recreate_star(TableStore(spark, location), read_star(spark, source))


def open_star(
    spark: SparkSession, location: str | None = None, seed: str | None = None
) -> TableStore:
    """Open a store. If it has no star schema yet, create an empty one, or copy the one at ``seed`` if given."""
    store = TableStore(spark, location)
    return (
        store
        if store.has(FACTS.name)
        else recreate_star(store, read_star(spark, seed) if seed else None)
    )


def describe_star(store: TableStore) -> DataFrame:
    """Return one row per stored column with its data type, constraints and non-null count."""
    descriptions = [
        _describe_table(store, store.describe(table.name)) for table in STAR_TABLES
    ]
    return reduce(DataFrame.unionByName, descriptions)


def _describe_table(store: TableStore, table: Table) -> DataFrame:
    columns = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.metadata.get("required", False)).alias("required"),
            F.lit(field.metadata.get("max_length")).cast("int").alias("max_length"),
            F.lit(field.metadata.get("refers_to")).cast("string").alias("refers_to"),
            F.count(field.name).alias("filled_rows"),
        )
        for ordinal, field in enumerate(table.schema, start=1)
    ]
    column_stats = store.read(table).agg(F.array(*columns).alias("columns"))
    return column_stats.select(
        F.lit(table.name).alias("table_name"), F.inline("columns")
    )


@job
def create_star_schema(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Recreate and reload the four star tables with their declared schemas and comments, then describe them."""
    return describe_star(copy_star(spark, data_dir, out))
