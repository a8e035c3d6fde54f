"""Jobs that clean raw rows and return or write the results."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.cleaning.responses import (
    clean,
    get_latest_responses,
    skip_reason,
    standardize_columns,
)
from tallystar.functions.conditions import first_matching_name
from tallystar.functions.lists import stripped_items
from tallystar.functions.numbers import parse_years
from tallystar.functions.text import first_non_empty, is_non_blank
from tallystar.jobs import job
from tallystar.schema import (
    CURRENT_EXPORT,
    LEGACY_EXPORT,
    RESPONSE_VALUE_COLUMNS,
    WANTED,
)
from tallystar.sources.store import save_table
from tallystar.sources.tables import read_table

log = logging.getLogger(__name__)

EDITIONS = {"current": CURRENT_EXPORT, "legacy": LEGACY_EXPORT}


def read_responses_by_edition(
    spark: SparkSession, data_dir: str, values: Sequence[str] = RESPONSE_VALUE_COLUMNS
) -> DataFrame:
    """Read the latest responses from both editions. IDs are scoped to an edition, so each is deduplicated separately."""
    current_df, legacy_df = (
        standardize_columns(
            read_table(spark, data_dir, table), keep=["row_no"]
        ).withColumn("edition", F.lit(edition))
        for edition, table in EDITIONS.items()
    )
    return get_latest_responses(
        current_df.unionByName(legacy_df), values, within=["edition"]
    ).drop("row_no")


@job
def clean_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw row into typed columns and flag rows eligible for the fact table as ``accepted``."""
    responses_df = clean(read_table(spark, data_dir, CURRENT_EXPORT), keep=["row_no"])
    return responses_df.withColumn(
        "accepted", F.isnotnull("response_id") & F.isnotnull("country")
    )


@job
def split_technology_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw row's used and wanted technologies into arrays. Unanswered questions yield empty arrays."""
    return read_table(spark, data_dir, CURRENT_EXPORT).select(
        "row_no",
        stripped_items("language_have_worked_with").alias("used"),
        stripped_items(WANTED).alias("wanted"),
    )


@job
def first_non_empty_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce the legacy edition's two experience columns, taking the first non-blank value in each row.

    A load uses a single column for the whole edition; this shows what a per-row fallback would recover.
    """
    columns = ("years_code_pro", "years_code_professional")
    source = first_matching_name({name: is_non_blank(name) for name in columns})
    return (
        read_table(spark, data_dir, LEGACY_EXPORT)
        .select(
            "row_no",
            first_non_empty(*columns).alias("years_text"),
            source.alias("source_column"),
        )
        .withColumn("years_of_experience", parse_years("years_text"))
    )


@job
def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine the rows that a load skips, with all their columns and the skip reason, so they can be repaired."""
    raw_df = read_table(spark, data_dir, CURRENT_EXPORT)
    quarantine_df = save_table(
        raw_df.withColumn("reason", skip_reason(raw_df)).filter(F.isnotnull("reason")),
        "quarantine",
        out,
    )
    reason_counts = dict(sorted(quarantine_df.groupBy("reason").count().collect()))
    log.info(
        "%d rows processed; skipped: %s",
        raw_df.count() - sum(reason_counts.values()),
        reason_counts,
    )
    return quarantine_df.select(
        "row_no",
        "batch_no",
        "reason",
        F.col("response_id").alias("raw_response_id"),
        F.col("country").alias("raw_country"),
    )


@job
def combine_survey_editions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Align the schemas of both editions and write them as one cleaned table with one row per respondent."""
    return save_table(
        read_responses_by_edition(spark, data_dir), "combined_responses", out
    )
