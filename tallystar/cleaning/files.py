"""Jobs that preview how incoming CSV files are parsed before loading."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.text import clean_text
from tallystar.jobs import job
from tallystar.notices import log_rows
from tallystar.schema import DELIVERED_FILES
from tallystar.sources.csv_exports import (
    parse_csv_contents,
    with_header_mapping,
    find_files_without_records,
)
from tallystar.sources.fields import FIELD_HEADERS
from tallystar.sources.store import save_table
from tallystar.sources.tables import read_table

log = logging.getLogger(__name__)


@job
def read_csv_records(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse all incoming files into records with twelve string fields, using each file's own header.

    Files with no records are logged and written to the ``files_without_records`` table.
    """
    files_df = read_table(spark, data_dir, DELIVERED_FILES)
    empty_files_df = save_table(
        find_files_without_records(files_df).select("file_no", "file_name"),
        "files_without_records",
        out,
    )
    log_rows(
        log,
        logging.WARNING,
        "File {file_no} ({file_name}) has no records",
        empty_files_df,
    )
    return parse_csv_contents(files_df).records.withColumns(
        {name: clean_text(name) for name in FIELD_HEADERS}
    )


@job
def resolve_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source header and its position for each file and target field, or nulls if the file lacks it."""
    mappings = F.arrays_zip(F.lit(list(FIELD_HEADERS)), "header_names", "field_nos")
    headers_df = with_header_mapping(read_table(spark, data_dir, DELIVERED_FILES))
    return headers_df.select(
        "file_no", F.inline(mappings).alias("target", "header_name", "field_no")
    )
