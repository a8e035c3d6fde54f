"""Jobs that validate raw and staged data before it is published or loaded into the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.cleaning.responses import (
    build_name_length_checks,
    build_overflow_checks,
    skip_reason,
)
from tallystar.functions.conditions import any_true, concat_matching_names
from tallystar.jobs import job
from tallystar.operators.items import explode_mentions
from tallystar.operators.joins import lookup_join
from tallystar.quality.constraints import (
    ColumnRule,
    column_rules,
    count_violations,
    find_key_violations,
    find_orphan_keys,
)
from tallystar.schema import (
    FACTS,
    LEGACY_EXPORT,
    MAX_NAME_LENGTH,
    STAGED_FACTS,
    STAGED_MEMBERS,
)
from tallystar.sources.scratch import materialize
from tallystar.sources.tables import read_table
from tallystar.star import read_star


def find_limit_violations(raw: DataFrame) -> DataFrame:
    """Return one row per raw value, from any edition, that would roll back a load, with the stage that would fail."""
    length_checks = build_name_length_checks(raw)
    overflow_checks = build_overflow_checks(raw)
    flagged = raw.filter(any_true(length_checks | overflow_checks)).withColumn(
        "offenders", concat_matching_names(length_checks | overflow_checks)
    )
    column = F.col("column_name")
    is_dimension_name = column.isin(*length_checks)
    return (
        explode_mentions(flagged, "offenders", "column_name")
        .filter(is_dimension_name | F.isnull(skip_reason(raw)))
        .select(
            "row_no",
            "column_name",
            "batch_no",
            F.when(is_dimension_name, "dimensions").otherwise("facts").alias("stage"),
            F.coalesce(
                *(
                    F.when(column == name, F.col(name))
                    for name in length_checks | overflow_checks
                )
            ).alias("raw_value"),
        )
    )


@job
def check_raw_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every value in the legacy export that would cause its load to roll back."""
    return find_limit_violations(read_table(spark, data_dir, LEGACY_EXPORT))


@job
def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in each staged batch. ``versions`` is 1 if the rows are identical.

    Violations are detected from the key columns alone; only the matching rows are then compared in full.
    """
    staged = read_table(spark, data_dir, STAGED_FACTS)
    key_cols = ["batch_no", "response_id"]
    invalid_keys = materialize(find_key_violations(staged, ["batch_no"], "response_id"))
    violation = F.when(F.isnull("response_id"), "null_key").otherwise("duplicate_key")
    return (
        lookup_join(staged, invalid_keys, key_cols, nulls_match=True)
        .distinct()
        .groupBy(*key_cols, violation.alias("violation"), "row_count")
        .agg(F.count("*").alias("versions"))
    )


@job
def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged facts that reference a country, employment or developer type that does not exist."""
    return find_orphan_keys(
        read_table(spark, data_dir, STAGED_FACTS),
        ["batch_no"],
        read_star(spark, data_dir),
    )


@job
def check_column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null, range and length violations in each staged batch."""
    results = count_violations(
        read_table(spark, data_dir, STAGED_FACTS), ["batch_no"], column_rules(FACTS)
    )
    return results.withColumn("passed", F.col("violations") == 0)


@job
def check_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each dimension's staged ids and names are non-null and unique, and names fit the length limit."""
    members = read_table(spark, data_dir, STAGED_MEMBERS)
    group_cols = ["dimension_name"]
    rules = [
        ColumnRule("member_id", "id_not_null", F.isnull("member_id")),
        ColumnRule("member_name", "name_not_null", F.isnull("member_name")),
        ColumnRule(
            "member_name", "name_length", F.length("member_name") > MAX_NAME_LENGTH
        ),
    ]
    results = count_violations(members, group_cols, rules).select(
        *group_cols, "rule_name", "violations"
    )
    for column, rule_name in (
        ("member_id", "id_unique"),
        ("member_name", "name_unique"),
    ):
        duplicates = F.when(
            F.isnotnull(column) & (F.col("count") > 1), F.col("count")
        ).otherwise(0)
        counts = (
            members.groupBy(*group_cols, column)
            .count()
            .groupBy(*group_cols)
            .agg(F.sum(duplicates).alias("violations"))
        )
        results = results.unionByName(counts.withColumn("rule_name", F.lit(rule_name)))
    return results.withColumn("passed", F.col("violations") == 0)
