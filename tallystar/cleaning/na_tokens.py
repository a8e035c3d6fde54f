"""Convert 'NA' to null after loading. Exports use 'NA' for skipped questions, and loads keep it as an answer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.jobs import job
from tallystar.schema import (
    CHOICE_COLUMNS,
    DEVELOPER_TYPE,
    DIMENSIONS,
    EMPLOYMENT,
    FACTS,
    NA,
    USED,
    WANTED,
)
from tallystar.sources.store import save_table
from tallystar.star import read_star

log = logging.getLogger(__name__)

# Maps each column that can be set to null to the string column checked for 'NA'.
_SOURCE_FIELD_BY_COLUMN = {
    EMPLOYMENT.key: EMPLOYMENT.label,
    DEVELOPER_TYPE.key: DEVELOPER_TYPE.label,
    **{name: name for name in (USED, WANTED, *CHOICE_COLUMNS)},
}


@job
def scrub_na_answers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the facts with answers equal to 'NA' set to null, dropping rows whose country is 'NA'."""
    star = read_star(spark, data_dir)
    facts_df = star.named(star.facts, *DIMENSIONS, how="left")
    is_valid = ~F.col("country").eqNullSafe(NA)
    na_checks = {
        column: F.col(source).eqNullSafe(NA)
        for column, source in _SOURCE_FIELD_BY_COLUMN.items()
    }

    scrubbed_df = facts_df.filter(is_valid).withColumns(
        {c: F.when(~is_na, F.col(c)) for c, is_na in na_checks.items()}
    )
    saved_df = save_table(scrubbed_df.select(*FACTS.columns), "scrubbed_responses", out)

    dropped_count, *na_counts = facts_df.agg(
        F.count_if(~is_valid),
        *(F.count_if(is_valid & is_na) for is_na in na_checks.values()),
    ).first()
    log.info(
        "%d facts dropped; values cleared: %s",
        dropped_count,
        dict(zip(na_checks, na_counts)),
    )
    return saved_df
