"""Data quality profiling jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.cleaning.responses import (
    get_accepted_responses,
    clean,
    parse_column,
    is_accepted,
)
from tallystar.functions.lists import SEPARATOR
from tallystar.functions.text import clean_text, strip
from tallystar.jobs import job
from tallystar.operators.items import count_mentions
from tallystar.operators.joins import lookup_join, with_group_aggregates
from tallystar.schema import (
    CURRENT_EXPORT,
    DIMENSIONS,
    EXPORT_ANSWER_COLUMNS,
    NA,
    RESPONSE_VALUE_COLUMNS,
    USED,
    WANTED,
)
from tallystar.sources.scratch import materialize
from tallystar.sources.tables import read_table
from tallystar.star import read_star


@job
def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each answer column per batch: null, blank, NA, padded and distinct counts, and maximum length.

    Pre-aggregating by value keeps the distinct count exact and the shuffle small.
    """
    group_cols = ["batch_no", "column_name"]
    text, row_count = F.col("text"), F.col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    return (
        read_table(spark, data_dir, CURRENT_EXPORT)
        .unpivot("batch_no", list(EXPORT_ANSWER_COLUMNS), "column_name", "value")
        .withColumn("text", clean_text("value"))
        .groupBy(*group_cols, "text", F.isnull("value").alias("is_null"))
        .agg(
            F.count("*").alias("count"),
            F.count_if(text != F.col("value")).alias("padded"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(row_count).alias("row_count"),
            count_rows_where(F.col("is_null")).alias("null_values"),
            count_rows_where(text.isNull() & ~F.col("is_null")).alias("blank_values"),
            count_rows_where(text == NA).alias("na_values"),
            F.sum("padded").alias("padded_values"),
            F.count(text).alias("distinct_values"),
            F.coalesce(F.max(F.length(text)), F.lit(0))
            .cast("long")
            .alias("max_length"),
        )
    )


@job
def dimension_member_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows and non-null salaries per dimension member, including unreferenced members."""
    star = read_star(spark, data_dir)
    member_cols = ["dimension_name", "member_id"]
    foreign_keys = [
        F.col(dimension.key).alias(dimension.name) for dimension in DIMENSIONS
    ]
    usage = (
        star.facts.unpivot("converted_comp_yearly", foreign_keys, *member_cols)
        .groupBy(*member_cols)
        .agg(
            F.count("*").alias("responses"),
            F.count("converted_comp_yearly").alias("salaries"),
        )
    )
    return (
        star.all_members()
        .join(usage, member_cols, "left")
        .fillna(0, ["responses", "salaries"])
    )


@job
def audit_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate response ids, the latest row for each, and whether it overwrites a salary with null.

    Duplicates are detected by id first, so only their rows need to be cleaned and compared in full.
    """
    raw = read_table(spark, data_dir, CURRENT_EXPORT)
    id_counts = (
        get_accepted_responses(raw, values=[])
        .groupBy(F.col("response_id").alias("id"))
        .count()
    )
    duplicate_ids = materialize(id_counts.filter(F.col("count") > 1).select("id"))
    accepted = raw.filter(is_accepted(raw)).withColumn(
        "id", parse_column(raw, "response_id")
    )
    has_salary = F.isnotnull("converted_comp_yearly")
    return (
        clean(
            lookup_join(accepted, duplicate_ids, ["id"]),
            RESPONSE_VALUE_COLUMNS,
            keep=["id", "row_no"],
        )
        .groupBy("id", *RESPONSE_VALUE_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("row_no").alias("first"),
            F.max("row_no").alias("last"),
        )
        .groupBy(F.col("id").alias("response_id"))
        .agg(
            F.sum("copies").alias("deliveries"),
            F.count("*").alias("versions"),
            F.min("first").alias("first_row_no"),
            F.max("last").alias("winning_row_no"),
            (F.bool_or(has_salary) & ~F.max_by(has_salary, "last")).alias(
                "salary_lost"
            ),
        )
    )


@job
def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each batch that are rejected, superseded by a later row, or current.

    This reconciles the source row count with the fact row count.
    """
    raw = read_table(spark, data_dir, CURRENT_EXPORT)
    source_counts = raw.groupBy("batch_no").agg(
        F.count("*").alias("rows_read"), F.count_if(is_accepted(raw)).alias("accepted")
    )
    grouped_by_id = get_accepted_responses(
        raw, values=[], keep=["batch_no", "row_no"]
    ).groupBy("response_id")
    current_counts = (
        grouped_by_id.agg(F.max_by("batch_no", "row_no").alias("batch_no"))
        .groupBy("batch_no")
        .count()
    )
    return source_counts.join(current_counts, "batch_no", "left").select(
        "batch_no",
        "rows_read",
        (F.col("rows_read") - F.col("accepted")).alias("rows_rejected"),
        (F.col("accepted") - F.zeroifnull("count")).alias("rows_superseded"),
        F.zeroifnull("count").alias("rows_current"),
    )


@job
def technology_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find technology names that differ only in case or padding and are counted separately in the reports."""
    technology_lists = read_star(spark, data_dir).facts.select(
        F.concat_ws(SEPARATOR, USED, WANTED).alias("items")
    )
    counts = count_mentions(technology_lists, [], "items", "spelling", "mentions")
    spellings = materialize(counts.withColumn("folded", F.lower(strip("spelling"))))
    most_common = F.min_by("spelling", F.struct(-F.col("mentions"), "spelling"))
    spelling_groups = with_group_aggregates(
        spellings, ["folded"], usual_spelling=most_common, variants=F.count("*")
    )
    return spelling_groups.filter(F.col("variants") > 1).select(
        "spelling", "usual_spelling", "mentions"
    )
