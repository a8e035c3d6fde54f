"""Incrementally maintain a table of peer averages as responses are inserted and updated.

The table stores each group's count and exact salary total, so a response can be retracted without loss of
precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.cleaning.responses import get_latest_responses
from tallystar.functions.numbers import rounded_mean
from tallystar.jobs import job
from tallystar.operators.latest import upsert
from tallystar.operators.totals import adjust_totals
from tallystar.reports.standard import PEER_DIMENSIONS
from tallystar.schema import CURRENT_EXPORT, LONG, SALARY, TEXT, TOTAL, Table, schema_of
from tallystar.sources.scratch import materialize, scratch_scope
from tallystar.sources.store import TableStore
from tallystar.sources.tables import read_table
from tallystar.star import Star, read_star

PEER_GROUP_COLUMNS = ["country", "dev_type"]
PEER_VALUE_COLUMNS = ["country", "developer_type", "converted_comp_yearly"]
PEER_AVERAGES = Table(
    "peer_averages",
    schema_of(
        country=TEXT,
        dev_type=TEXT,
        respondents=LONG,
        salary_total=TOTAL,
        average_peer_salary=SALARY,
    ),
    comment="The salaries of each country and developer type",
)
APPLIED_RESPONSES = Table(
    "applied_responses",
    schema_of(
        response_id=LONG,
        country=TEXT,
        developer_type=TEXT,
        converted_comp_yearly=SALARY,
    ),
    comment="The responses that count in the peer averages in place of the star's facts",
    key=("response_id",),
)


def compute_updated_averages(
    store: TableStore, added_df: DataFrame, retracted_df: DataFrame
) -> DataFrame:
    """Return the stored averages adjusted for the added and retracted responses."""

    def to_deltas(df: DataFrame) -> DataFrame:
        return (
            df.select(*PEER_VALUE_COLUMNS, F.lit(1))
            .toDF(*PEER_GROUP_COLUMNS, "salary_total", "respondents")
            .dropna()
        )

    existing_df = store.read(PEER_AVERAGES).drop("average_peer_salary")
    totals_df = adjust_totals(
        existing_df,
        to_deltas(added_df),
        to_deltas(retracted_df),
        PEER_GROUP_COLUMNS,
        "respondents",
    )
    return totals_df.withColumn(
        "average_peer_salary", rounded_mean(F.col("salary_total"), F.col("respondents"))
    )


def _get_star_responses(star: Star) -> DataFrame:
    return star.named(star.facts, *PEER_DIMENSIONS).select(*APPLIED_RESPONSES.columns)


def initialize_peer_averages(store: TableStore, star: Star) -> DataFrame:
    """Rebuild the peer averages table from the star schema."""
    responses_df = _get_star_responses(star)
    with store.transaction() as txn:
        txn.recreate(PEER_AVERAGES)
        txn.recreate(APPLIED_RESPONSES)
    return store.save(
        PEER_AVERAGES,
        compute_updated_averages(store, responses_df, responses_df.limit(0)),
    )


def apply_export(store: TableStore, star: Star, raw_df: DataFrame) -> DataFrame:
    """Add an export's responses to the averages and retract the fact rows or earlier export rows they replace."""
    with scratch_scope(), store.transaction() as txn:
        added_df = materialize(
            get_latest_responses(raw_df, PEER_VALUE_COLUMNS).select(
                *APPLIED_RESPONSES.columns
            )
        )
        existing_df = upsert(
            _get_star_responses(star),
            store.read(APPLIED_RESPONSES),
            APPLIED_RESPONSES.key,
        )
        retracted_df = existing_df.join(
            added_df.select("response_id"), "response_id", "left_semi"
        )
        txn.replace(
            PEER_AVERAGES, compute_updated_averages(store, added_df, retracted_df)
        )
        txn.upsert(APPLIED_RESPONSES, added_df)
    return store.read(PEER_AVERAGES)


@job
def refresh_peer_averages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rebuild the peer averages table, apply the current export, and return the before and after values."""
    star = read_star(spark, data_dir)
    store = TableStore(spark, out)
    snapshots = {
        "before": materialize(initialize_peer_averages(store, star)),
        "after": apply_export(store, star, read_table(spark, data_dir, CURRENT_EXPORT)),
    }
    before_df, after_df = (
        averages_df.drop("salary_total").toDF(
            *PEER_GROUP_COLUMNS, f"respondents_{snapshot}", f"average_{snapshot}"
        )
        for snapshot, averages_df in snapshots.items()
    )
    return before_df.join(after_df, PEER_GROUP_COLUMNS, "full").fillna(
        0, ["respondents_before", "respondents_after"]
    )
