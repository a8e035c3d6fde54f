"""Convert an out-of-order stream of responses into a change stream of inserts and retractions.

The latest version of each response is kept in Spark's keyed state, so a micro-batch only touches state for its own
IDs. Functions that run on executors are nested, so the package does not need to be installed there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Bucket adjacent IDs into one state entry, because each entry accessed costs a call into Python.
IDS_PER_ENTRY_BITS = 8


def pre_deduplicate(df: DataFrame, key: str, order_by: str | None = None) -> DataFrame:
    """Statelessly deduplicate each Arrow batch by key before a shuffle, keeping the highest ``order_by`` row."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([(order_by, "descending")]) if order_by else batch
            yield batch.take(
                np.unique(
                    batch[key].dictionary_encode("encode").indices, return_index=True
                )[1]
            )

    return df.mapInArrow(deduplicate_batches, df.schema)


def to_change_stream(responses: DataFrame) -> DataFrame:
    """Convert responses to a change stream, treating the highest ``row_no`` per ID as the current version.

    Each change has the response's values and a ``counts`` flag: true for an insert, false for a retraction.
    """
    value_schema = responses.drop("response_id", "row_no").schema

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = (
            {key: (row_no, content) for key, row_no, content in zip(*state.get)}
            if state.exists
            else {}
        )
        latest = dict(previous)
        for batch in batches:
            for key, row_no, content in zip(
                *(batch[name].tolist() for name in ("response_id", "row_no", "content"))
            ):
                if key not in latest or row_no > latest[key][0]:
                    latest[key] = row_no, content
        if changed_keys := [
            key for key, record in latest.items() if record != previous.get(key)
        ]:
            state.update((list(latest), *map(list, zip(*latest.values()))))
            changes = [(latest[key][1], True) for key in changed_keys]
            changes += [
                (previous[key][1], False) for key in changed_keys if key in previous
            ]
            yield pd.DataFrame(changes, columns=["content", "counts"])

    serialized = responses.select(
        "response_id",
        "row_no",
        F.to_json(F.struct(*value_schema.names)).alias("content"),
    )
    bucket = F.shiftright("response_id", IDS_PER_ENTRY_BITS)
    by_bucket = (
        pre_deduplicate(serialized, "response_id", "row_no")
        .withColumn("entry", bucket)
        .groupBy("entry")
    )
    changes = by_bucket.applyInPandasWithState(
        update_state,
        outputStructType="content string, counts boolean",
        stateStructType="ids array<long>, row_nos array<long>, contents array<string>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return changes.select(
        F.from_json("content", value_schema).alias("values"), "counts"
    ).select("values.*", "counts")
