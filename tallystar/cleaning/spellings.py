"""Profile raw numeric strings: how each distinct value is parsed, and how many answers fail to parse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.numbers import (
    parse_salary,
    parse_years,
    salary_literal,
    years_literal,
    parse_years_phrase,
)
from tallystar.functions.text import clean_text
from tallystar.jobs import job
from tallystar.schema import CURRENT_EXPORT, LEGACY_EXPORT
from tallystar.sources.fields import resolve_source_columns
from tallystar.sources.tables import read_table


def _count_raw_values(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    """Count rows per distinct field value across both editions. Aggregating first means each value is parsed only once."""
    current_df, legacy_df = (
        read_table(spark, data_dir, table).select(
            clean_text(resolve_source_columns(table.columns)[field]).alias("text")
        )
        for table in (CURRENT_EXPORT, LEGACY_EXPORT)
    )
    return (
        current_df.unionByName(legacy_df)
        .groupBy("text")
        .agg(F.count("*").alias("row_count"))
    )


def _parse_status(literal: Column, parsed_column: str) -> Column:
    return (
        F.when(F.isnull("text"), "missing")
        .when(F.isnull(literal), "invalid")
        .when(F.isnull(parsed_column), "too_large")
        .otherwise("parsed")
    )


@job
def parse_salary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct salary string with its parsed amount, parse status and row count."""
    status = _parse_status(salary_literal("text"), "salary")
    return (
        _count_raw_values(spark, data_dir, "converted_comp_yearly")
        .withColumn("salary", parse_salary("text"))
        .select(
            F.col("text").alias("salary_text"),
            "salary",
            status.alias("outcome"),
            "row_count",
        )
    )


@job
def parse_years_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct years-of-experience string, including phrases, with its parsed value, status and row count."""
    numeric_status = _parse_status(years_literal("text"), "years_of_experience")
    status = F.when(F.isnotnull(parse_years_phrase("text")), "phrase").otherwise(
        numeric_status
    )
    return (
        _count_raw_values(spark, data_dir, "years_code")
        .withColumn("years_of_experience", parse_years("text"))
        .select(
            F.col("text").alias("years_text"),
            "years_of_experience",
            status.alias("outcome"),
            "row_count",
        )
    )
