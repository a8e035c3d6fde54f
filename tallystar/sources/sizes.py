"""Estimate the in-memory size of DataFrames, which compressed file sizes do not reflect."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Bytes Spark uses for a fixed-width value, a pointer to a variable-length value, or a row's null bitmap.
SLOT_BYTES = 8
_FILE_BYTES_PER_TASK = 8 * 2**20

_size_observations: WeakKeyDictionary[DataFrame, Observation] = WeakKeyDictionary()
_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def file_bytes(stored_df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes."""
    return stored_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def input_bytes(df: DataFrame) -> int:
    """Return the total size of a query's input files. Spark treats other sources as arbitrarily large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size())
    )


def decoded_bytes(stored_df: DataFrame) -> int:
    """Return the total decoded size of the rows. Requires a scan unless the size was observed on write."""
    if stored_df not in _size_cache:
        observation = _size_observations.get(stored_df)
        # Metrics may be missing if a busy listener bus dropped the event or an empty plan was optimized away.
        metrics = observation._jo.getOrEmpty() if observation else None
        _size_cache[stored_df] = (
            metrics.apply("bytes")
            if metrics and metrics.nonEmpty()
            else _measure_decoded_bytes(stored_df)
        ) or 0
    return _size_cache[stored_df]


def _measure_decoded_bytes(stored_df: DataFrame) -> int | None:
    num_partitions = min(file_bytes(stored_df) // _FILE_BYTES_PER_TASK + 1, 2**31 - 1)
    return stored_df.coalesce(num_partitions).agg(_total_width(stored_df)).first()[0]


def observe_size(df: DataFrame, observation: Observation) -> DataFrame:
    """Attach an observation that records the DataFrame's decoded size on the next action."""
    return df.observe(observation, _total_width(df).alias("bytes"))


def register_size_observation(
    stored_df: DataFrame, observation: Observation
) -> DataFrame:
    _size_observations[stored_df] = observation
    return stored_df


def _total_width(df: DataFrame) -> Column:
    widths = (
        _width(F.col(f"`{field.name.replace('`', '``')}`"), field.dataType)
        for field in df.schema
    )
    return F.sum(F.lit(sum(widths, SLOT_BYTES)))


def _width(value: Column, dtype: DataType) -> Column | int:
    if isinstance(dtype, (StringType, BinaryType)):
        return SLOT_BYTES + F.zeroifnull(F.octet_length(value)).cast("long")
    if isinstance(dtype, StructType):
        return sum(
            (_width(value[field.name], field.dataType) for field in dtype),
            2 * SLOT_BYTES,
        )
    if isinstance(dtype, MapType):
        entry_type = StructType(
            [StructField("key", dtype.keyType), StructField("value", dtype.valueType)]
        )
        return _width(F.map_entries(value), ArrayType(entry_type))
    if isinstance(dtype, ArrayType):
        if isinstance(element_width := _width(value[0], dtype.elementType), int):
            data_bytes = F.array_size(value).cast("long") * element_width
        else:
            data_bytes = F.aggregate(
                value,
                F.lit(0).cast("long"),
                lambda acc, x: acc + _width(x, dtype.elementType),
            )
        return 2 * SLOT_BYTES + F.zeroifnull(data_bytes)
    return SLOT_BYTES
