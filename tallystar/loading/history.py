"""SCD Type 2 response history, for point-in-time queries of the survey as of any batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.cleaning.responses import get_latest_responses
from tallystar.jobs import job
from tallystar.schema import (
    ANSWER_COLUMNS,
    CURRENT_EXPORT,
    DIMENSIONS,
    FACTS,
    INT,
    LONG,
    RESPONSE_VALUE_COLUMNS,
    TEXT,
    Table,
    schema_of,
)
from tallystar.sources.scratch import materialize, scratch_scope
from tallystar.sources.store import TableStore
from tallystar.sources.tables import read_table
from tallystar.star import Star, read_star

HISTORY = Table(
    "response_history",
    schema_of(
        response_id=LONG,
        version_no=INT,
        from_batch=INT,
        to_batch=INT,
        **{dimension.label: TEXT for dimension in DIMENSIONS},
        **{name: FACTS.schema[name].dataType for name in ANSWER_COLUMNS},
    ),
    comment="Each version of a response, with the delivery that opened it and the one that replaced it",
)
_LATEST_BATCH_KEY = "latest_delivery_in_history"


def initialize_history(store: TableStore, star: Star) -> None:
    """Reset the history, seeding it with each of the star's facts as version 1."""
    with store.transaction() as txn:
        txn.replace(HISTORY, star.responses().withColumn("version_no", F.lit(1)))
        txn.marks[_LATEST_BATCH_KEY] = None


@scratch_scope()
def extend_history(store: TableStore, raw: DataFrame) -> DataFrame:
    """Apply batches in ascending order and return the history. Unchanged responses do not create a new version.

    The latest batch may be replayed, which overwrites its earlier values for the ids in the replay. Any older
    batch raises ``ValueError``.
    """
    incoming_df = materialize(
        get_latest_responses(raw, within=["batch_no"]).drop("row_no")
    )
    min_batch, max_batch = incoming_df.agg(F.min("batch_no"), F.max("batch_no")).first()
    high_watermark = store.mark(_LATEST_BATCH_KEY)
    if min_batch is None:
        return store.read(HISTORY)
    if high_watermark is not None and min_batch < high_watermark:
        raise ValueError(
            f"Delivery {min_batch} cannot be applied after delivery {high_watermark}"
        )
    existing_df = (
        store.read(HISTORY)
        .drop("version_no", "to_batch")
        .withColumn("is_new", F.lit(False))
    )
    records = existing_df.unionByName(
        incoming_df.withColumnRenamed("batch_no", "from_batch").withColumn(
            "is_new", F.lit(True)
        )
    )
    with store.transaction() as txn:
        txn.replace(HISTORY, _build_scd2_versions(records))
        txn.marks[_LATEST_BATCH_KEY] = max_batch
    return store.read(HISTORY)


def _build_scd2_versions(records: DataFrame) -> DataFrame:
    """Build SCD2 versions in one shuffle. An id has at most two input rows per batch, however often it was sent."""
    window = Window.partitionBy("response_id").orderBy(
        F.asc_nulls_first("from_batch"), "is_new"
    )

    def drop_where(df: DataFrame, condition: Column) -> DataFrame:
        return df.withColumn("gone", condition).filter(~F.col("gone").eqNullSafe(True))

    values = F.struct(*RESPONSE_VALUE_COLUMNS)
    deduplicated_df = drop_where(
        records, F.lead("from_batch").over(window) == F.col("from_batch")
    )
    changed_df = drop_where(deduplicated_df, F.lag(values).over(window) == values)
    return changed_df.withColumns(
        {
            "version_no": F.row_number().over(window),
            "to_batch": F.lead("from_batch").over(window),
        }
    )


def responses_as_of(history: DataFrame, batch_no: int) -> DataFrame:
    """Return the version of each response that was current after ``batch_no`` was applied."""
    has_started, has_expired = (
        F.col(name) <= batch_no for name in ("from_batch", "to_batch")
    )
    return history.filter(
        (F.isnull("from_batch") | has_started) & (F.isnull("to_batch") | ~has_expired)
    )


@job
def build_response_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Seed the response history table from the given star, then apply the current export's batches."""
    store = TableStore(spark, out)
    initialize_history(store, read_star(spark, data_dir))
    return extend_history(store, read_table(spark, data_dir, CURRENT_EXPORT))
