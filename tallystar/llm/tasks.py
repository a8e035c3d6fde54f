"""Helpers for running NumPy and Arrow code in Spark tasks on bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.arrays import lengths_to_offsets, run_start_mask

# Target chunk size. Texts are never split, so an oversized text becomes the last one in its chunk.
CHUNK_BYTES = 2 * 2**20


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], text_col: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to chunks of a string or binary column as an Arrow UDF, producing one value per row."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _chunk_slices(batch):
                yield func(batch[chunk])

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every expression that uses it.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text_col)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to row chunks sized by ``text``. It returns any number of rows as a dictionary of columns."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(batch[chunk]))
            for batch in batches
            for chunk in _chunk_slices(batch["text"])
        )

    return df.mapInArrow(apply, schema)


def _chunk_slices(texts: pa.Array) -> list[slice]:
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    starts = np.flatnonzero(run_start_mask(offsets[:-1] // CHUNK_BYTES)).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def tree_sum_vectors(
    texts: DataFrame, func: Callable[[Iterator[pa.Array]], np.ndarray], size: int
) -> np.ndarray:
    """Compute an int64 vector per partition from chunks of one column, then sum the vectors with ``treeAggregate``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[0][chunk] for batch in batches for chunk in _chunk_slices(batch[0])
        )
        yield pa.record_batch({"vector": [func(chunks).tobytes()]})

    vectors = texts.mapInArrow(apply, "vector binary").rdd.map(
        lambda row: np.frombuffer(row.vector, np.int64)
    )
    return vectors.treeAggregate(np.zeros(size, np.int64), np.add, np.add)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that unpickles to the wrapped object, even where that object's module cannot be imported."""

    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)
