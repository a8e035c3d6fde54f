"""Helpers for running streaming queries with exactly-once semantics across restarts.

Every ``start_*`` function takes a streaming DataFrame and a store location. By default, the query processes
all available data and stops. Set ``every`` to a trigger interval, such as "5 minutes", to keep it running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallystar.schema import Table
from tallystar.sources.scratch import create_scratch_location, scratch_scope
from tallystar.sources.store import TableStore, Transaction


def _start(
    writer: DataStreamWriter, location: str, name: str, every: str | None
) -> StreamingQuery:
    configured_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option(
        "checkpointLocation", f"{location}/_streams/{name}"
    ).start()


def start_foreach_batch(
    stream_df: DataFrame,
    location: str,
    name: str,
    batch_handler: Callable[[DataFrame, TableStore, Transaction], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler`` on each micro-batch and commit its changes atomically with the batch ID.

    Spark may replay the last micro-batch after a restart. The stored batch ID makes that replay idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, location)
        last_batch_id = store.mark(name)
        if last_batch_id == batch_id:
            # Upstream stateful operators only commit their state when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
        elif batch_id == (0 if last_batch_id is None else last_batch_id + 1):
            with scratch_scope(), store.transaction() as transaction:
                batch_handler(batch_df, store, transaction)
                transaction.marks[name] = batch_id
        else:
            raise RuntimeError(
                f"{location} is at micro-batch {last_batch_id} of {name}, but its checkpoint at {batch_id}"
            )

    return _start(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        location,
        name,
        every,
    )


def start_append_stream(
    stream_df: DataFrame, location: str, name: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream to the Parquet directory ``name``. The sink's metadata log hides uncommitted files."""
    return _start(
        stream_df.writeStream.format("parquet").option("path", f"{location}/{name}"),
        location,
        name,
        every,
    )


def process_available(
    start_query: Callable[[DataFrame, str], StreamingQuery],
    stream_df: DataFrame,
    out: str | None,
) -> TableStore:
    """Run a streaming query until all available data is processed and return its output store."""
    location = out or create_scratch_location(stream_df.sparkSession)
    start_query(stream_df, location).awaitTermination()
    return TableStore(stream_df.sparkSession, location)


def read_appended(spark: SparkSession, location: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(f"{location}/{table.name}")
