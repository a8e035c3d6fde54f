"""Column expressions shared by the operators, and helpers for passing input columns through unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def has_words(text_col: str) -> Column:
    # Fast path: text that sorts at or after "!" starts with a word, which avoids decoding it for the regex.
    return F.coalesce(
        (F.col(text_col) >= "!") | F.col(text_col).rlike(WORD_PATTERN), F.lit(False)
    )


def word_count(text_col: str) -> Column:
    return F.zeroifnull(F.regexp_count(text_col, F.lit(WORD_PATTERN))).cast("long")


def document_key() -> Column:
    """Build a composite key of id and text hash that identifies a document even when ids are null or duplicated.

    The key is never null. It sorts by id, with null ids last.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnumbered"),
        F.zeroifnull("doc_id").cast("long").alias("id"),
        F.xxhash64("text").alias("version"),
    )


def doc_id_from_key(key: Column) -> Column:
    """Extract the ``doc_id`` from a ``document_key``."""
    return F.when(~key["unnumbered"], key["id"])


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash to shuffle in place of the full value."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def is_finite_vector(vector: Column) -> Column:
    """Check that the array is non-null and contains no null, NaN or infinite values."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def pack_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the given working columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_columns(packed_df: DataFrame, **columns: Column) -> DataFrame:
    """Restore the input columns from ``row`` and add the given columns, replacing any with the same name."""
    input_columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    return packed_df.select(
        *(
            input_columns
            | {name: column.alias(name) for name, column in columns.items()}
        ).values()
    )
