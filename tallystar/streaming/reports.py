"""Streaming reports that are updated incrementally as responses and corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystar.analytics.peer_averages import (
    PEER_AVERAGES,
    PEER_VALUE_COLUMNS,
    compute_updated_averages,
)
from tallystar.cleaning.responses import get_accepted_responses
from tallystar.jobs import job
from tallystar.operators.items import count_mentions, top_items
from tallystar.operators.joins import broadcast_if_small
from tallystar.operators.ranking import quantile_position, values_at_positions
from tallystar.operators.totals import adjust_totals
from tallystar.reports.standard import TOP_USED
from tallystar.schema import (
    COUNTRY,
    CURRENT_EXPORT,
    LONG,
    SALARY,
    TEXT,
    USED,
    Table,
    schema_of,
)
from tallystar.sources.scratch import materialize
from tallystar.sources.store import TableStore, Transaction
from tallystar.sources.tables import stream_table
from tallystar.star import Star, read_star
from tallystar.streaming.corrections import to_change_stream
from tallystar.streaming.runner import (
    start_append_stream,
    process_available,
    start_foreach_batch,
    read_appended,
)

MIN_SALARIES_FOR_ALERTS = 30

TECHNOLOGY_COUNTS = Table(
    "technology_counts", schema_of(country=TEXT, technology=TEXT, usage_count=LONG)
)
TOP_TECHNOLOGIES = Table(
    "top_technologies",
    schema_of(country=TEXT, technology=TEXT, usage_count=LONG, technology_rank=LONG),
)
SALARY_ALERTS = Table(
    "salary_alerts",
    schema_of(
        row_no=LONG,
        response_id=LONG,
        country=TEXT,
        salary=SALARY,
        low_bound=SALARY,
        high_bound=SALARY,
        side=TEXT,
    ),
)


def _split_additions_and_retractions(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    materialized = materialize(changes)
    return materialized.filter("counts"), materialized.filter("NOT counts")


def _update_ranking(changes: DataFrame, store: TableStore, change: Transaction) -> None:
    added_counts, retracted_counts = (
        count_mentions(responses, ["country"], USED, "technology", "usage_count")
        for responses in _split_additions_and_retractions(changes)
    )
    stored_counts = store.read(TECHNOLOGY_COUNTS)
    group_keys = ["country", "technology"]
    counts = materialize(
        adjust_totals(
            stored_counts, added_counts, retracted_counts, group_keys, "usage_count"
        )
    )
    change.replace(TECHNOLOGY_COUNTS, counts)
    change.replace(
        TOP_TECHNOLOGIES,
        top_items(counts, ["country"], "technology", "usage_count", TOP_USED),
    )


def start_top_technologies(
    raw: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the five most used technologies per country. A correction retracts the previous response for its ID."""
    responses = get_accepted_responses(raw, ["country", USED], keep=["row_no"])
    return start_foreach_batch(
        to_change_stream(responses),
        location,
        TOP_TECHNOLOGIES.name,
        _update_ranking,
        every,
    )


def _update_averages(
    changes: DataFrame, store: TableStore, change: Transaction
) -> None:
    change.replace(
        PEER_AVERAGES,
        compute_updated_averages(store, *_split_additions_and_retractions(changes)),
    )


def start_peer_averages(
    raw: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the mean salary per country and developer type.

    A correction can move a salary to another group or remove it.
    """
    responses = get_accepted_responses(raw, PEER_VALUE_COLUMNS, keep=["row_no"])
    return start_foreach_batch(
        to_change_stream(responses),
        location,
        PEER_AVERAGES.name,
        _update_averages,
        every,
    )


def start_salary_alerts(
    raw: DataFrame, location: str, star: Star, every: str | None = None
) -> StreamingQuery:
    """Append an alert for each incoming salary outside its country's 1st to 99th percentile range.

    Bounds are computed from the star schema once, at query start, for countries with at least 30 salaries.
    """
    positions = {"low_bound": quantile_position(1), "high_bound": quantile_position(99)}
    percentiles = values_at_positions(
        star.salaries_in(),
        ["country_id"],
        "salary",
        positions,
        min_size=MIN_SALARIES_FOR_ALERTS,
    )
    bounds = materialize(star.named(percentiles, COUNTRY))
    salary = F.col("salary")
    alerts = (
        get_accepted_responses(
            raw, ["country", "converted_comp_yearly"], keep=["row_no"]
        )
        .withColumnRenamed("converted_comp_yearly", "salary")
        .join(broadcast_if_small(bounds), "country")
        .withColumn(
            "side",
            F.when(salary < F.col("low_bound"), "low").when(
                salary > F.col("high_bound"), "high"
            ),
        )
        .filter(F.isnotnull("side"))
    )
    return start_append_stream(
        alerts.select(*SALARY_ALERTS.columns), location, SALARY_ALERTS.name, every
    )


@job
def stream_top_technologies(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the current export and return the top technologies per country."""
    store = process_available(
        start_top_technologies, stream_table(spark, data_dir, CURRENT_EXPORT), out
    )
    return store.read(TOP_TECHNOLOGIES)


@job
def stream_peer_averages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the current export and return the resulting peer averages table."""
    store = process_available(
        start_peer_averages, stream_table(spark, data_dir, CURRENT_EXPORT), out
    )
    return store.read(PEER_AVERAGES).drop("salary_total")


@job
def stream_salary_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the current export and return salary outlier alerts, using the star schema as the baseline."""
    star = read_star(spark, data_dir)
    raw = stream_table(spark, data_dir, CURRENT_EXPORT)
    store = process_available(
        lambda stream_df, location: start_salary_alerts(stream_df, location, star),
        raw,
        out,
    )
    return read_appended(spark, store.location, SALARY_ALERTS)
