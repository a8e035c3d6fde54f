"""Column expressions for parsing user-entered numbers and for exact rounding.

The ``parse_*`` functions convert raw text to a typed value, returning null if the text is malformed or the number
overflows. Loads must distinguish the two: malformed text is a missing answer, whereas an overflow fails the load.
``is_integer`` and the ``*_literal`` functions therefore check only the syntax, regardless of magnitude.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallystar.functions.conditions import first_matching_name
from tallystar.functions.text import WHITESPACE_CLASS, as_column, strip
from tallystar.schema import PERCENT, SALARY, YEARS

_INTEGER_PATTERN = (
    rf"\A[{WHITESPACE_CLASS}]*+([+-]?[0-9]++(?:_[0-9]++)*+)[{WHITESPACE_CLASS}]*+\z"
)
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_SHORT_DIGITS_PATTERN = r"\A[0-9]{1,8}\z"
_LONG_OR_EXPONENT_PATTERN = r"[eE]|.{8}"
_MAX_SAFE_LONG_DIGITS = 18

# The questionnaire's open-ended experience answers in lower case, keyed by the number of years they map to.
YEARS_PHRASES = {
    "0.5": ("less than 1 year", "<1", "< 1"),
    "50": ("more than 50 years", ">50", "> 50"),
}


def _without(text: Column | str, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character))
    return text


def is_integer(text: Column | str) -> Column:
    """Return whether the text is an optionally signed integer in ASCII digits.

    Single underscores are allowed between digits. '12.0' does not match.
    """
    return F.rlike(text, F.lit(_INTEGER_PATTERN))


def parse_integer(text: Column | str) -> Column:
    """Parse a raw id as a 64-bit integer, so that '+5' and '005' are the same id."""
    return _without(
        F.nullif(F.regexp_extract(text, _INTEGER_PATTERN, 1), F.lit("")), "_"
    ).try_cast("long")


def integer_overflows(text: Column | str) -> Column:
    return (
        (F.octet_length(text) > _MAX_SAFE_LONG_DIGITS)
        & is_integer(text)
        & F.isnull(parse_integer(text))
    )


def _number_literal(text: Column | str) -> Column:
    """Extract an ASCII decimal or scientific literal, ignoring underscores. 'NaN' and 'Infinity' do not match."""
    return F.regexp_substr(_without(strip(text), "_"), F.lit(_NUMBER_PATTERN))


def salary_literal(text: Column | str) -> Column:
    """Extract a numeric literal after removing thousands separators and dollar signs."""
    return _number_literal(_without(text, ",$"))


def parse_years_phrase(text: Column | str) -> Column:
    """Map a known phrase to its number of years, ignoring case."""
    lowered = F.lower(strip(text))
    return first_matching_name(
        {years: lowered.isin(*phrases) for years, phrases in YEARS_PHRASES.items()}
    )


def years_literal(text: Column | str) -> Column:
    """Extract a numeric literal from a number or known phrase. Unlike in salaries, ',' and '$' are invalid."""
    return F.coalesce(_number_literal(text), parse_years_phrase(text))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that ``func`` can reference it several times without duplicating its expression.

    This also keeps a rarely used branch out of whole-stage codegen, as the JVM does not JIT-compile oversized methods.
    """
    return F.transform(F.array(value), func)[0]


def _to_decimal(literal: Column, data_type: DecimalType) -> Column:
    """Cast a literal to the decimal type, rounding half away from zero. Return null on overflow."""
    # The decimal cast rejects '0e99' and would expand '1e-999999999' digit by digit. Both round to zero.
    rounds_to_zero = F.abs(literal.try_cast("double")) < 10.0 ** -(data_type.scale + 1)
    return F.when(rounds_to_zero, "0").otherwise(literal).try_cast(data_type)


def _parse(text: Column | str, literal: Column, data_type: DecimalType) -> Column:
    """Parse text as a decimal, skipping the full parse for the common cases: a short digit string or no digits."""
    fast_path = as_column(text).try_cast("int").cast(data_type)
    slow_path = _bind_once(literal, lambda number: _to_decimal(number, data_type))
    return F.when(F.rlike(text, F.lit(_SHORT_DIGITS_PATTERN)), fast_path).when(
        F.rlike(text, F.lit("[0-9]")), slow_path
    )


def parse_salary(text: Column | str) -> Column:
    return _parse(text, salary_literal(text), SALARY)


def parse_years(text: Column | str) -> Column:
    return _parse(text, years_literal(text), YEARS)


def _overflows(text: Column | str, literal: Column, data_type: DecimalType) -> Column:
    cast_fails = _bind_once(
        literal,
        lambda number: F.isnotnull(number) & F.isnull(_to_decimal(number, data_type)),
    )
    return F.when(
        F.rlike(text, F.lit(_LONG_OR_EXPONENT_PATTERN)), cast_fails
    ).otherwise(False)


def salary_overflows(text: Column | str) -> Column:
    return _overflows(text, salary_literal(text), SALARY)


def years_overflow(text: Column | str) -> Column:
    return _overflows(text, _number_literal(text), YEARS)


def safe_divide(total: Column, count: Column) -> Column:
    """Divide a total by a count to 15 decimal places. Return null if the count is zero.

    For counts up to 10^13 the error is too small to cross a half-cent boundary, so rounding the result to cents
    equals rounding the exact fraction. ``avg`` keeps six places and can round incorrectly at 10,000 rows or more.
    """
    divisor = F.nullifzero(count).cast("decimal(20,0)")
    # Dividing a high-precision total directly would lose scale, so use decimal division only for the remainder.
    fraction = ((total % divisor) / divisor).cast("decimal(16,15)")
    return (F.call_function("div", total, divisor) + fraction).cast("decimal(30,15)")


def rounded_mean(
    total: Column, count: Column, data_type: DecimalType = SALARY
) -> Column:
    """Return the exact mean rounded half away from zero to two decimal places, or null if the count is zero."""
    rounding_offset = F.when(total < 0, -count).otherwise(count)
    hundredths = F.call_function(
        "div", total * 200 + rounding_offset, F.nullifzero(count) * 2
    )
    return (hundredths * F.expr("0.01BD")).cast(data_type)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative counts using integer division, without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    return floor_div(dividend + (divisor - 1), divisor)


def percent(count: Column, total: Column) -> Column:
    """Return ``100 * count / total`` rounded half up to two decimal places.

    Uses integer arithmetic because ratios such as 23/160 round incorrectly as doubles.
    """
    hundredths = floor_div(count * 20_000 + total, total * 2)
    return (hundredths.cast("decimal(5,0)") * F.expr("0.01BD")).cast(PERCENT)
