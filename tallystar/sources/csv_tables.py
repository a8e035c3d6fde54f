"""Write and read typed tables as CSV files with a header, with a lossless round trip."""

from __future__ import annotations

import csv
import io
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallystar.plans.execution import run_write
from tallystar.sources.files import SharedPath, TemporaryFolder

# RFC 4180 quoting with whitespace preserved. An explicit line separator keeps a quoted CRLF from becoming LF.
CSV_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap their size.
MAX_RECORDS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write CSV files to a new directory. Sorted input keeps its order when the files are read in name order."""
    options = {**CSV_DIALECT, "maxRecordsPerFile": MAX_RECORDS_PER_FILE}
    run_write(df, lambda output_df: output_df.write.options(**options).csv(output_dir))


def publish_csv(df: DataFrame, output_dir: str) -> None:
    """Publish the DataFrame as numbered files starting at ``part-000000.csv``, overwriting existing ones.

    All rows are staged before any target file is modified. Leftover part files are truncated to just the header
    rather than deleted. Files with other names are left unchanged.
    """
    target = SharedPath(df.sparkSession, output_dir)
    staging = TemporaryFolder(df.sparkSession, output_dir, prefix="_staging")
    try:
        staged_dir = staging / "rows"
        write_csv(df, staged_dir.location)
        staged_names = {
            f"part-{i:06d}.csv": staged_name
            for i, staged_name in enumerate(staged_dir.names("part-*"))
        }
        for name, staged_name in staged_names.items():
            (staged_dir / staged_name).become(target / name)
    finally:
        staging.remove()
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    for name in target.names(f"part-{'[0-9]' * 6}.csv")[len(staged_names) :]:
        (target / name).write_text(header.getvalue())


def read_csv(spark: SparkSession, input_dir: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``. An unquoted empty field is null; a quoted one is an empty string."""
    # Spark reads both as null unless nullValue is a string that never occurs in the data.
    options = {
        **CSV_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**options).csv(input_dir)
