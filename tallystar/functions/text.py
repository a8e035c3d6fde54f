"""Column expressions for cleaning and comparing free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace (up to U+3000) and the separators U+001C to U+001F, as a string and as a Java regex class.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
WHITESPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"


def as_column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing Unicode whitespace. SQL's ``trim`` removes only U+0020."""
    return F.btrim(text, F.lit(WHITESPACE))


def clean_text(text: Column | str) -> Column:
    """Return the stripped text, or null if it is blank. 'NA' is not treated as null."""
    text = as_column(text)
    # Most values start and end with printable ASCII, and checking for that is much cheaper than stripping.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_stripped = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.nullif(F.when(is_stripped, text).otherwise(strip(text)), F.lit(""))


def is_non_blank(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character. The result is never null."""
    return F.isnotnull(text) & F.rlike(text, F.lit(f"[^{WHITESPACE_CLASS}]"))


def first_non_empty(*cols: Column | str) -> Column:
    """Return the first non-blank value among the columns, stripped."""
    return F.coalesce(*(clean_text(col) for col in cols))


def is_longer_than(text: Column | str, limit: int) -> Column:
    """Return whether the stripped text exceeds ``limit`` characters. A byte-length check short-circuits most rows."""
    return (F.octet_length(text) > limit) & (F.length(strip(text)) > limit)


def row_key(*cols: Column | str) -> Column:
    """Build a null-safe composite key string that is equal for two rows if and only if all their values are equal.

    Each value is length-prefixed, so its content cannot be mistaken for a delimiter.
    """
    string_cols = [as_column(col).cast("string") for col in cols]
    return F.concat(
        *(
            F.coalesce(F.concat(F.octet_length(col), F.lit(":"), col), F.lit("-"))
            for col in string_cols
        )
    )
