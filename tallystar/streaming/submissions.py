"""Streaming jobs for daily submission counts, late data tracking and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystar.functions.text import clean_text, row_key
from tallystar.jobs import job
from tallystar.operators.joins import lookup_join
from tallystar.schema import (
    CURRENT_EXPORT,
    DATE,
    EXPORT_ANSWER_COLUMNS,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    Table,
    schema_of,
)
from tallystar.sources.scratch import materialize, scratch_scope
from tallystar.sources.store import TableStore, Transaction
from tallystar.sources.tables import read_table, stream_table
from tallystar.streaming.corrections import pre_deduplicate
from tallystar.streaming.runner import (
    start_append_stream,
    process_available,
    start_foreach_batch,
    read_appended,
)

SECONDS_PER_DAY = 86_400
ALLOWED_DELAY_DAYS = 7

DAILY_SUBMISSIONS = Table(
    "daily_submissions",
    schema_of(submitted_day=DATE, country=TEXT, submissions=LONG, deliveries=LONG),
    key=("submitted_day", "country"),
)
TIMELINESS = Table(
    "delivery_timeliness",
    schema_of(
        batch_no=INT,
        latest=TIMESTAMP,
        cutoff=TIMESTAMP,
        on_time=LONG,
        late=LONG,
        undated=LONG,
    ),
)
LATE_ROWS = Table("late_rows", CURRENT_EXPORT.schema)
SUBMISSIONS = Table(
    "submissions",
    schema_of(submitted_at=TIMESTAMP, **dict.fromkeys(EXPORT_ANSWER_COLUMNS, TEXT)),
)

_TIMELINESS_COUNTS = ("on_time", "late", "undated")


def _store_daily_counts(
    changed_days: DataFrame, store: TableStore, change: Transaction
) -> None:
    change.upsert(DAILY_SUBMISSIONS, materialize(changed_days))


def start_daily_submissions(
    raw: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain submission counts per UTC day and country.

    There is no watermark, so arbitrarily late rows still update their day. The state holds a count and a set
    of delivery numbers per day and country. Each micro-batch emits only the groups it updates.
    """
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds("submitted_at") / SECONDS_PER_DAY).cast("int")
    )
    daily_counts = (
        raw.filter(F.isnotnull("submitted_at"))
        .groupBy(day.alias("submitted_day"), clean_text("country").alias("country"))
        .agg(
            F.count("*").alias("submissions"),
            F.size(F.collect_set("batch_no")).alias("deliveries"),
        )
    )
    return start_foreach_batch(
        daily_counts,
        location,
        DAILY_SUBMISSIONS.name,
        _store_daily_counts,
        every,
        "update",
    )


def _compute_cutoffs(store: TableStore, incoming: DataFrame) -> DataFrame:
    """Merge stored and incoming delivery statistics and compute each delivery's lateness cutoff.

    Raises ValueError if this would change a cutoff that has already been used to classify rows.
    """
    stored = store.read(TIMELINESS).withColumn(
        "judged", F.col("on_time") + F.col("late") > 0
    )
    totals = (
        stored.unionByName(incoming, allowMissingColumns=True)
        .groupBy("batch_no")
        .agg(
            *(F.max(name).alias(name) for name in ("latest", "cutoff", "judged")),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in _TIMELINESS_COUNTS),
        )
    )
    # An unpartitioned window is safe here because there is only one row per delivery.
    max_event_time = F.max("latest").over(
        Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    )
    cutoff = F.timestamp_micros(
        F.unix_micros(max_event_time) - ALLOWED_DELAY_DAYS * SECONDS_PER_DAY * 10**6
    )
    has_cutoff_conflict = F.col("judged") & ~cutoff.eqNullSafe(F.col("cutoff"))
    deliveries = materialize(
        totals.withColumn("moved", has_cutoff_conflict).withColumn("cutoff", cutoff)
    )
    if (
        affected_batch_no := deliveries.filter("moved")
        .agg(F.min("batch_no"))
        .first()[0]
    ) is not None:
        raise ValueError(
            f"An earlier delivery arrived after delivery {affected_batch_no}, and would move its cutoff"
        )
    return deliveries


def _track_timeliness(raw: DataFrame, store: TableStore, change: Transaction) -> None:
    # Count all timestamped rows as on time, then reclassify the late ones once the cutoffs are known.
    incoming = raw.groupBy("batch_no").agg(
        F.max("submitted_at").alias("latest"),
        F.count("submitted_at").alias("on_time"),
        F.count_if(F.isnull("submitted_at")).alias("undated"),
    )
    deliveries = _compute_cutoffs(store, incoming)
    late_rows = materialize(
        lookup_join(raw, deliveries, ["batch_no"]).filter(
            F.col("submitted_at") < F.col("cutoff")
        )
    )
    count_updates = {
        "on_time": F.col("on_time") - F.zeroifnull("count"),
        "late": F.col("late") + F.zeroifnull("count"),
    }
    with_late_counts = deliveries.join(
        late_rows.groupBy("batch_no").count(), "batch_no", "left"
    )
    change.replace(TIMELINESS, with_late_counts.withColumns(count_updates))
    change.append(LATE_ROWS, late_rows)


@scratch_scope()
def announce_deliveries(store: TableStore, backlog: DataFrame) -> None:
    """Precompute cutoffs for the deliveries in ``backlog`` so that their rows can be streamed in any order."""
    store.save(
        TIMELINESS,
        _compute_cutoffs(
            store,
            backlog.groupBy("batch_no").agg(F.max("submitted_at").alias("latest")),
        ),
    )


def start_late_submissions(
    raw: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Count and store rows submitted more than seven days before the latest submission in earlier deliveries.

    Spark's built-in watermark advances per micro-batch and drops late rows. This cutoff advances per delivery,
    so results are independent of micro-batch boundaries, provided that deliveries arrive in ascending order
    or are registered first with ``announce_deliveries``.
    """
    return start_foreach_batch(raw, location, TIMELINESS.name, _track_timeliness, every)


def start_drop_repeats(
    raw: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate submissions by content hash and append them. The state holds only hashes and never expires."""
    dedup_key = row_key(F.unix_micros("submitted_at"), *EXPORT_ANSWER_COLUMNS)
    hashed = raw.select(
        *SUBMISSIONS.columns, F.unhex(F.sha2(dedup_key, 256)).alias("digest")
    )
    deduplicated = pre_deduplicate(hashed, "digest").dropDuplicates(["digest"])
    return start_append_stream(
        deduplicated.select(*SUBMISSIONS.columns), location, SUBMISSIONS.name, every
    )


@job
def stream_daily_submissions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the current export and return submission counts per day and country."""
    store = process_available(
        start_daily_submissions, stream_table(spark, data_dir, CURRENT_EXPORT), out
    )
    return store.read(DAILY_SUBMISSIONS)


@job
def stream_late_submissions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the current export and return each delivery's cutoff and its on-time, late and undated row counts."""
    store = TableStore(spark, out)
    announce_deliveries(store, read_table(spark, data_dir, CURRENT_EXPORT))
    raw = stream_table(spark, data_dir, CURRENT_EXPORT)
    return (
        process_available(start_late_submissions, raw, store.location)
        .read(TIMELINESS)
        .drop("latest")
    )


@job
def stream_drop_repeats(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the current export and return the deduplicated submissions."""
    store = process_available(
        start_drop_repeats, stream_table(spark, data_dir, CURRENT_EXPORT), out
    )
    return read_appended(spark, store.location, SUBMISSIONS)
