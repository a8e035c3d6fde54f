"""Batch and streaming readers for input tables, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.schema import Table
from tallystar.sources.files import SharedPath
from tallystar.sources.store import MissingTableError

# Micro-batch limits: large enough to saturate a big cluster, small enough to reprocess after a restart.
TRIGGER_SETTING = "spark.tallystar.bytesPerTrigger"
BYTES_PER_TRIGGER = 256 * 2**30
FILES_PER_TRIGGER = 10_000


def table_path(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Return the path of the table's Parquet file or directory under ``data_dir``."""
    path = f"{data_dir.rstrip('/')}/{table.name}.parquet"
    if not SharedPath(spark, path).exists():
        raise MissingTableError(f"{data_dir} lacks {table.name}")
    return path


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(table_path(spark, data_dir, table))


def stream_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the table's existing and newly added files as a stream."""
    path = table_path(spark, data_dir, table)
    if SharedPath(spark, path).is_file():
        # The streaming file source accepts a directory or a glob pattern, but not a plain file path.
        path = f"{path[:-1]}[{path[-1]}]"
    bytes_per_trigger = spark.conf.get(TRIGGER_SETTING, str(BYTES_PER_TRIGGER))
    return (
        spark.readStream.schema(table.schema)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(path)
    )


def stream_file_paths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the ``path`` of each existing and newly added file in a directory, without reading its content."""
    reader = spark.readStream.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    return (
        reader.format("binaryFile")
        .option("maxFilesPerTrigger", FILES_PER_TRIGGER)
        .load(input_dir)
        .select("path")
    )
