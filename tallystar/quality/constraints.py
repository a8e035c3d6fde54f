"""Key and column constraint checks for the star schema, since Parquet does not enforce constraints.

Each check takes a DataFrame and ``group_cols``, and validates each group independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallystar.schema import DIMENSIONS, Table
from tallystar.star import Star


@dataclass(frozen=True)
class ColumnRule:
    column: str
    name: str
    broken: Column


def column_rules(table: Table) -> list[ColumnRule]:
    """Build the not-null, numeric range and maximum length rules from the table's schema."""
    rules = [
        ColumnRule(name, "not_null", F.isnull(name)) for name in table.rule("required")
    ]
    for field in table.schema:
        if isinstance(field.dataType, DecimalType):
            limit = 10 ** (field.dataType.precision - field.dataType.scale)
            rules.append(ColumnRule(field.name, "range", F.abs(field.name) >= limit))
    for name, limit in table.rule("max_length").items():
        rules.append(ColumnRule(name, "max_length", F.length(name) > limit))
    return rules


def enforce_constraints(df: DataFrame, table: Table) -> DataFrame:
    """Return ``df`` with checks that fail the job on the first value that violates a column rule."""
    checked_cols = {name: F.col(name) for name in table.columns}
    for rule in column_rules(table):
        error = F.raise_error(f"{table.name}.{rule.column} breaks the rule {rule.name}")
        checked_cols[rule.column] = F.when(rule.broken, error).otherwise(
            checked_cols[rule.column]
        )
    return df.withColumns(checked_cols)


def count_violations(
    df: DataFrame, group_cols: Sequence[str], rules: Sequence[ColumnRule]
) -> DataFrame:
    """Compute ``rows_checked`` and ``violations`` for each group and rule in a single pass."""
    rule_results = F.array(
        *(
            F.struct(
                F.lit(rule.column).alias("column_name"),
                F.lit(rule.name).alias("rule_name"),
                F.count("*").alias("rows_checked"),
                F.count_if(rule.broken).alias("violations"),
            )
            for rule in rules
        )
    )
    return (
        df.groupBy(*group_cols)
        .agg(rule_results.alias("findings"))
        .select(*group_cols, F.inline("findings"))
    )


def find_key_violations(
    df: DataFrame, group_cols: Sequence[str], key_col: str
) -> DataFrame:
    """Return the null or duplicate key values within each group, with their ``row_count``."""
    key_counts = df.groupBy(*group_cols, key_col).agg(F.count("*").alias("row_count"))
    return key_counts.filter(F.isnull(key_col) | (F.col("row_count") > 1))


def find_orphan_keys(
    facts: DataFrame, group_cols: Sequence[str], star: Star
) -> DataFrame:
    """Return foreign keys with no matching dimension member, with their row count and lowest response id.

    Facts are aggregated to distinct keys before the anti join with the dimensions.
    """
    foreign_keys = [dimension.key for dimension in DIMENSIONS]
    members = [
        star.members(d).select(
            F.lit(d.key).alias("column_name"), F.col(d.key).alias("missing_id")
        )
        for d in DIMENSIONS
    ]
    return (
        facts.unpivot(
            [*group_cols, "response_id"], foreign_keys, "column_name", "missing_id"
        )
        .filter(F.isnotnull("missing_id"))
        .groupBy(*group_cols, "column_name", "missing_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("response_id").alias("first_response_id"),
        )
        .join(
            reduce(DataFrame.unionByName, members),
            ["column_name", "missing_id"],
            "left_anti",
        )
        .select(
            *group_cols, "column_name", "missing_id", "row_count", "first_response_id"
        )
    )


def audit_constraints(
    df: DataFrame, group_cols: Sequence[str], table: Table, star: Star
) -> DataFrame:
    """Return one row per group and table constraint, with the number of failing rows in ``violations``."""
    # Add placeholder rules so that key constraints appear in the output even with zero violations.
    key_rules = [
        *(
            ColumnRule(column, "unique", F.lit(False))
            for column in table.rule("unique")
        ),
        *(
            ColumnRule(column, "foreign_key", F.lit(False))
            for column in table.rule("refers_to")
        ),
    ]
    violations = count_violations(
        df, group_cols, [*column_rules(table), *key_rules]
    ).drop("rows_checked")
    for column in table.rule("unique"):
        duplicate_keys = find_key_violations(
            df.dropna(subset=column), group_cols, column
        )
        violations = violations.union(
            duplicate_keys.select(
                *group_cols, F.lit(column), F.lit("unique"), "row_count"
            )
        )
    if table.rule("refers_to"):
        violations = violations.union(
            find_orphan_keys(df, group_cols, star).select(
                *group_cols, "column_name", F.lit("foreign_key"), "row_count"
            )
        )
    return violations.groupBy(*group_cols, "column_name", "rule_name").agg(
        F.sum("violations").alias("violations")
    )
