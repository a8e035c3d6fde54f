"""Column expressions for multi-value answers stored as ';'-delimited strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions.text import WHITESPACE_CLASS, as_column

SEPARATOR = ";"


def stripped_items(text: Column | str) -> Column:
    """Split a raw answer into items stripped of all surrounding whitespace, preserving order and duplicates."""
    boundary_char = f"[^{SEPARATOR}{WHITESPACE_CLASS}]"
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")),
        F.lit(f"{boundary_char}(?:[^{SEPARATOR}]*{boundary_char})?"),
        0,
    )


def list_items(text: Column | str) -> Column:
    """Split a stored answer into items, trimming only ASCII spaces as the reports do."""
    text = as_column(text)
    # Trimming each item would require a higher-order function, which Spark's codegen does not support.
    is_padded = F.contains(text, F.lit(f" {SEPARATOR}")) | F.contains(
        text, F.lit(f"{SEPARATOR} ")
    )
    unpadded = F.regexp_replace(text, f"(?:(?<! ) ++)?{SEPARATOR} *+", SEPARATOR)
    trimmed = F.trim(F.coalesce(F.when(is_padded, unpadded), text, F.lit("")))
    return F.array_remove(F.split(trimmed, SEPARATOR), "")


def distinct_items(text: Column | str) -> Column:
    """Return the distinct items of a stored answer, or an empty array if it is null."""
    return F.array_distinct(list_items(text))


def item_set(text: Column | str) -> Column:
    """Return the distinct items sorted by code point, so that equal sets produce equal arrays."""
    return F.sort_array(distinct_items(text))


def canonicalize_items(text: Column | str) -> Column:
    """Join the sorted, distinct items into a canonical string, which is empty if there are no items."""
    return F.array_join(item_set(text), SEPARATOR)


def has_any_item(text: Column | str) -> Column:
    """Return whether the answer contains at least one item, without splitting it."""
    return F.rlike(text, F.lit(f"[^ {SEPARATOR}]"))


def has_item(text: Column | str, item: str) -> Column:
    """Return whether the answer contains this exact item. A substring check avoids the split for most rows."""
    return F.contains(text, F.lit(item)) & F.array_contains(list_items(text), item)
