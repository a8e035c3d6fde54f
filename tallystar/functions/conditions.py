"""Helpers for combining named boolean conditions."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_true(conditions: Mapping[str, Column]) -> Column:
    """Return whether at least one condition is true. The result is never null."""
    return F.coalesce(
        reduce(operator.or_, conditions.values(), F.lit(False)), F.lit(False)
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions, joined by ';'."""
    return F.concat_ws(
        ";", *(F.when(condition, name) for name, condition in conditions.items())
    )


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
