"""Single source of truth for parsing raw rows, skipping invalid ones and checking column limits.

``raw_df`` always holds string columns named after the headers of any edition. Values and checks are each computed
directly from those columns, so a query evaluates only the ones it uses, and a filter on a check stays cheap
when Spark pushes it down to the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions import numbers
from tallystar.functions.text import clean_text, is_non_blank, is_longer_than, strip
from tallystar.operators.latest import latest_per_key
from tallystar.schema import (
    CHOICE_COLUMNS,
    DIMENSIONS,
    FACTS,
    MAX_NAME_LENGTH,
    RESPONSE_COLUMNS,
    RESPONSE_VALUE_COLUMNS,
    USED,
    WANTED,
)
from tallystar.sources.fields import FIELD_HEADERS, resolve_source_columns

# Maps each response column to its raw source field and parser.
_COLUMN_PARSERS = {
    "response_id": ("response_id", numbers.parse_integer),
    "country": ("country", clean_text),
    "employment_type": ("employment", clean_text),
    "developer_type": ("dev_type", clean_text),
    "converted_comp_yearly": ("converted_comp_yearly", numbers.parse_salary),
    "years_of_experience": ("years_code", numbers.parse_years),
    **{name: (name, clean_text) for name in (USED, WANTED, *CHOICE_COLUMNS)},
}
_NAME_LENGTH_CHECKS = dict.fromkeys(
    ("country", "employment", "dev_type"),
    partial(is_longer_than, limit=MAX_NAME_LENGTH),
)
_FACT_OVERFLOW_CHECKS = {
    "response_id": numbers.integer_overflows,
    "converted_comp_yearly": numbers.salary_overflows,
    "years_code": numbers.years_overflow,
    **{
        name: partial(is_longer_than, limit=limit)
        for name, limit in FACTS.rule("max_length").items()
    },
}


def _get_raw_field(raw_df: DataFrame, field: str) -> Column:
    source = resolve_source_columns(raw_df.columns)[field]
    return F.col(source) if source else F.lit(None).cast("string")


def standardize_columns(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map the raw columns to the twelve standard field names so that editions can be unioned."""
    return raw_df.select(
        *keep, *(_get_raw_field(raw_df, field).alias(field) for field in FIELD_HEADERS)
    )


def parse_column(raw_df: DataFrame, column: str) -> Column:
    """Parse one typed response column. IDs and numbers that overflow their type become null."""
    field, parser = _COLUMN_PARSERS[column]
    return parser(_get_raw_field(raw_df, field)).alias(column)


def clean(
    raw_df: DataFrame,
    columns: Sequence[str] = RESPONSE_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse the given response columns for every raw row, passing the ``keep`` columns through unchanged."""
    return raw_df.select(*keep, *(parse_column(raw_df, column) for column in columns))


def unpivot_member_names(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot each raw row into three rows, one per ``dimension_name``, with a nullable ``member_name``."""
    labels = [
        parse_column(raw_df, dimension.label).alias(dimension.name)
        for dimension in DIMENSIONS
    ]
    return raw_df.unpivot(list(keep), labels, "dimension_name", "member_name")


def replace_null_tokens(raw_df: DataFrame, tokens: Sequence[str]) -> DataFrame:
    """Replace placeholder tokens such as 'NA' with null in the source columns."""
    if not tokens:
        return raw_df
    sources = filter(None, resolve_source_columns(raw_df.columns).values())
    return raw_df.withColumns(
        {name: F.when(~strip(name).isin(*tokens), F.col(name)) for name in sources}
    )


def skip_reason(raw_df: DataFrame) -> Column:
    """Return the reason a load skips the row, or null if it is not skipped."""
    raw_id = _get_raw_field(raw_df, "response_id")
    return (
        F.when(~is_non_blank(raw_id), "missing_id")
        .when(~is_non_blank(_get_raw_field(raw_df, "country")), "missing_country")
        .when(~numbers.is_integer(raw_id), "bad_id")
    )


def is_accepted(raw_df: DataFrame) -> Column:
    """Check that the row has the required fact fields: a country and an integer ID that does not overflow."""
    raw_id = _get_raw_field(raw_df, "response_id")
    has_valid_id = (
        F.isnotnull(raw_id)
        & numbers.is_integer(raw_id)
        & ~numbers.integer_overflows(raw_id)
    )
    return has_valid_id & is_non_blank(_get_raw_field(raw_df, "country"))


def _build_limit_checks(
    raw_df: DataFrame, checks: Mapping[str, Callable[[str], Column]]
) -> dict[str, Column]:
    sources = resolve_source_columns(raw_df.columns)
    return {
        sources[field]: exceeds_limit(sources[field])
        for field, exceeds_limit in checks.items()
        if sources[field]
    }


def build_name_length_checks(raw_df: DataFrame) -> dict[str, Column]:
    """Build checks, keyed by raw column, for names too long for their dimension. These also apply to skipped rows."""
    return _build_limit_checks(raw_df, _NAME_LENGTH_CHECKS)


def build_overflow_checks(raw_df: DataFrame) -> dict[str, Column]:
    """Build checks, keyed by raw column, for values that exceed fact table limits. These do not apply to skipped rows."""
    return _build_limit_checks(raw_df, _FACT_OVERFLOW_CHECKS)


def get_accepted_responses(
    raw_df: DataFrame,
    values: Sequence[str] = RESPONSE_VALUE_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the accepted rows with the ``keep`` columns, ``response_id`` and the parsed ``values`` columns."""
    return clean(raw_df.filter(is_accepted(raw_df)), ["response_id", *values], keep)


def get_latest_responses(
    raw_df: DataFrame,
    values: Sequence[str] = RESPONSE_VALUE_COLUMNS,
    order: Sequence[str] = ("row_no",),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the latest accepted row per respondent, with the ``within``, ``order``, ID and ``values`` columns.

    ``within`` adds columns to the deduplication key. Values are parsed only after deduplication.
    """
    accepted_df = raw_df.filter(is_accepted(raw_df)).withColumn(
        "_id", parse_column(raw_df, "response_id")
    )
    latest_df = latest_per_key(accepted_df, ["_id", *within], order)
    return clean(latest_df, values, [*within, *order, "_id"]).withColumnRenamed(
        "_id", "response_id"
    )
