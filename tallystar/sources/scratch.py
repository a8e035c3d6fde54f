"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from pathlib import Path
from typing import ParamSpec

from pyspark.sql import DataFrame, Observation, SparkSession

from tallystar.plans.execution import run_write
from tallystar.sources.files import TemporaryFolder
from tallystar.sources.sizes import input_bytes, observe_size, register_size_observation

Arguments = ParamSpec("Arguments")

# When compacting, target one output file per this many bytes of query input.
INPUT_BYTES_PER_FILE = 4 * 2**20

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. A local session that has none uses the temporary folder."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_location(spark: SparkSession) -> str:
    """Create an empty directory for a job with no output location. It is deleted on application exit."""
    return TemporaryFolder(spark, shared_folder(spark)).location


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in shared storage and read it back, so that it is computed only once.

    This truncates the lineage, freezes partition-dependent values, and records the actual data size so that
    joins broadcast the result only when it is small enough.
    """
    spark = rows.sparkSession
    temp_dir = TemporaryFolder(spark, shared_folder(spark))
    observation = Observation()
    if (scratch_dirs := _scope.get()) is not None:
        scratch_dirs.append(temp_dir)
    path = f"{temp_dir.location}/rows"
    run_write(
        _compact_small_output(rows),
        lambda df: observe_size(df, observation).write.parquet(path),
    )
    return register_size_observation(
        spark.read.schema(rows.schema).parquet(path), observation
    )


def _compact_small_output(rows: DataFrame) -> DataFrame:
    """Repartition a small query's output into fewer files, unless AQE partition coalescing is enabled.

    The shuffle is intentional. With ``coalesce``, a task would process many partitions in sequence and hold
    the memory for all their sorts and aggregations until it finished.
    """
    get_conf = rows.sparkSession.conf.get
    if get_conf("spark.sql.adaptive.coalescePartitions.enabled").lower() == "true":
        return rows
    num_files = input_bytes(rows) // INPUT_BYTES_PER_FILE + 1
    return (
        rows.repartition(num_files)
        if num_files < int(get_conf("spark.sql.shuffle.partitions"))
        else rows
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized in a block or decorated function when it exits, instead of on application exit."""
    scratch_dirs: list[TemporaryFolder] = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for temp_dir in scratch_dirs:
            temp_dir.remove()


def self_contained(
    build: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables on return."""

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(materialize, build(*args, **kwargs))

    return wrapper
