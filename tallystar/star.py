"""Read access to the star schema for analyses: the fact table and joins to its three dimensions."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.joins import lookup_join
from tallystar.operators.latest import latest_per_key, upsert
from tallystar.schema import (
    DIMENSIONS,
    FACTS,
    MERGED_ARRIVALS,
    QUEUED_FACTS,
    RESPONSE_COLUMNS,
    STAR_TABLES,
    Dimension,
    Table,
)
from tallystar.sources.store import TableStore
from tallystar.sources.tables import read_table


class Star:
    """The four tables of the star schema, each loaded lazily on first access.

    Analyses group and shuffle by the compact surrogate keys and join names last. Dimensions grow with free-text
    answers, so they are broadcast only while they are small.
    """

    def __init__(self, reader: Callable[[Table], DataFrame]):
        self._read = reader
        self._opened: dict[str, DataFrame] = {}

    def table(self, table: Table) -> DataFrame:
        if table.name not in self._opened:
            self._opened[table.name] = self._read(table)
        return self._opened[table.name]

    @property
    def facts(self) -> DataFrame:
        return self.table(FACTS)

    def members(self, dimension: Dimension) -> DataFrame:
        return self.table(dimension.table)

    def all_members(self) -> DataFrame:
        """Union the three dimensions into one DataFrame of ``dimension_name``, ``member_id`` and ``member_name``."""
        tables = [
            self.members(d).select(F.lit(d.name), d.key, d.label) for d in DIMENSIONS
        ]
        return reduce(DataFrame.union, tables).toDF(
            "dimension_name", "member_id", "member_name"
        )

    def named(
        self, df: DataFrame, *dimensions: Dimension, how: str = "inner"
    ) -> DataFrame:
        """Look up member names by surrogate key. With ``how="left"``, a null or unmatched key gives a null name."""
        for dimension in dimensions:
            df = lookup_join(df, self.members(dimension), [dimension.key], how)
        return df

    def keyed(self, responses: DataFrame) -> DataFrame:
        """Look up the three surrogate keys by member name. A null or unmatched name gives a null key."""
        for dimension in DIMENSIONS:
            responses = lookup_join(
                responses, self.members(dimension), [dimension.label], "left"
            )
        return responses

    def facts_in(self, *dimensions: Dimension) -> DataFrame:
        """Return the facts with a matching member in each of the given dimensions."""
        return self.named(self.facts, *dimensions, how="left_semi")

    def salaries_in(self, *dimensions: Dimension) -> DataFrame:
        """Return the ``facts_in`` rows with non-null compensation, renaming that column to ``salary``."""
        facts = self.facts_in(*dimensions).withColumnRenamed(
            "converted_comp_yearly", "salary"
        )
        return facts.filter(F.col("salary").isNotNull())

    def responses(self) -> DataFrame:
        """Return all facts, denormalized with member names in place of surrogate keys."""
        return self.named(self.facts, *DIMENSIONS, how="left").select(*RESPONSE_COLUMNS)

    def create_views(self) -> None:
        """Register each of the four tables as a session-scoped temporary view of the same name."""
        for table in STAR_TABLES:
            self.table(table).createOrReplaceTempView(table.name)


def stored_star(store: TableStore) -> Star:
    """Return the star schema in a store, merging on read any facts queued by a running stream."""

    def read(table: Table) -> DataFrame:
        if table.name == FACTS.name and store.has(QUEUED_FACTS.name):
            return upsert(
                store.read(FACTS),
                filter_unmerged(get_latest_arrivals(store)),
                FACTS.key,
            )
        return store.read(table)

    store.require(*(table.name for table in STAR_TABLES))
    return Star(read)


def get_latest_arrivals(store: TableStore) -> DataFrame:
    """Return the row with the highest ``arrival`` per response ID and feed. Merged rows have null fact values."""
    arrivals = store.read(QUEUED_FACTS).unionByName(
        store.read(MERGED_ARRIVALS), allowMissingColumns=True
    )
    return latest_per_key(arrivals, ["response_id", "feed"], ["arrival"])


def filter_unmerged(arrivals: DataFrame) -> DataFrame:
    return arrivals.filter(F.isnotnull("country_id")).select(*FACTS.columns)


def read_star(spark: SparkSession, location: str) -> Star:
    """Read the star schema from a location containing either a ``TableStore`` or plain Parquet tables."""
    store = TableStore(spark, location)
    return (
        stored_star(store)
        if store.has(FACTS.name)
        else Star(partial(read_table, spark, location))
    )
