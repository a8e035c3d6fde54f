"""Test column expressions against Python reference implementations. Malformed inputs are synthetic."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from fractions import Fraction
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from tallystar.functions import lists, numbers
from tallystar.functions.text import (
    WHITESPACE,
    clean_text,
    first_non_empty,
    is_non_blank,
    is_longer_than,
    row_key,
)
from tallystar.models.features import has_real_technology, item_tokens
from tests.support import create_dataframe, technologies


def evaluate_expressions(spark, texts, *expressions):
    rows = (
        create_dataframe(spark, "text string", [(text,) for text in texts])
        .select("text", *expressions)
        .collect()
    )
    return {row[0]: row[1] if len(expressions) == 1 else tuple(row[1:]) for row in rows}


def generate_random_strings(tokens, count=1_500, longest=6):
    rng = Random(0)
    return sorted(
        {"".join(rng.choices(tokens, k=rng.randint(0, longest))) for _ in range(count)}
    )


def round_to_cents(amount):
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_decimal(text, limit):
    """Parse text with Python's Decimal and return (rounded value or None, overflow flag)."""
    try:
        number = Decimal(text)
    except InvalidOperation:
        return None, False
    if not number.is_finite() or not text.strip().isascii():
        return None, False
    return (
        (None, True)
        if number.copy_abs() >= limit - Decimal("0.005")
        else (round_to_cents(number), False)
    )


def test_clean_text_strips_only_surrounding_unicode_whitespace(spark):
    non_whitespace = [
        "a",
        "NA",
        "~",
        "!",
        "é",
        "à",
        "🐍",
        "\x00",
        "\x7f",
        "\u200b",
        "\ufeff",
    ]
    texts = generate_random_strings([*WHITESPACE, *non_whitespace], longest=3)
    actual = evaluate_expressions(
        spark,
        texts,
        clean_text("text"),
        is_non_blank("text"),
        is_longer_than("text", 1),
    )
    assert actual == {
        text: (text.strip() or None, bool(text.strip()), len(text.strip()) > 1)
        for text in texts
    }


def test_first_non_empty_does_not_skip_invalid_values(spark):
    expression = first_non_empty("text", F.lit(" 7 "))
    assert evaluate_expressions(spark, [None, "\t", " NA"], expression) == {
        None: "7",
        "\t": "7",
        " NA": "NA",
    }


def test_integer_parsing_matches_python_reference(spark):
    def parse_reference(text):
        if not re.fullmatch(r"[+-]?[0-9]+(_[0-9]+)*", text.strip()):
            return None, False, False
        fits_int64 = -(2**63) <= int(text.strip()) < 2**63
        return int(text.strip()) if fits_int64 else None, True, not fits_int64

    texts = generate_random_strings(
        ["1", "0", "999999999", "_", "+", "-", ".", " ", "\n", "\x1f", "\x01", "٣"]
    )
    texts += [
        str(sign * 2**63 + offset) for sign in (1, -1) for offset in (-1, 0)
    ] + ["0" * 500 + "1", "1_" * 1_000 + "1"]
    expressions = [
        spark_fn("text")
        for spark_fn in (
            numbers.parse_integer,
            numbers.is_integer,
            numbers.integer_overflows,
        )
    ]
    assert evaluate_expressions(spark, texts, *expressions) == {
        text: parse_reference(text) for text in texts
    }


NUMERIC_STRINGS = [
    *generate_random_strings(["995", "9999", *"105..eE-+_,$ \u00a0d"], 4_000),
    *[
        "$1,234.565",
        "NaN",
        "Infinity",
        "0e99",
        "1e-999999999",
        "1e999999999",
        "0x10",
        "1f",
        "٣",
        "0." + "4" * 90,
    ],
    *[
        "9999999999999.994",
        "9999999999999.995",
        "-99999999.995",
        "99999999",
        "100000000",
        "0" * 60 + "1.005",
    ],
]


@pytest.mark.parametrize(
    "parse, overflows, ignored, limit",
    [
        (numbers.parse_salary, numbers.salary_overflows, ",$", 10**13),
        (numbers.parse_years, numbers.years_overflow, "", 10**8),
    ],
)
def test_decimal_parsing_matches_python_reference(
    spark, parse, overflows, ignored, limit
):
    actual = evaluate_expressions(
        spark, NUMERIC_STRINGS, parse("text"), overflows("text").eqNullSafe(True)
    )
    assert actual == {
        text: parse_decimal(text.translate(str.maketrans("", "", ignored)), limit)
        for text in NUMERIC_STRINGS
    }


def test_experience_phrases_ignore_case_but_not_inner_spacing(spark):
    expected = {
        **dict.fromkeys(["Less than 1 year", "<1", " < 1\t"], Decimal("0.5")),
        **dict.fromkeys(["MORE than 50 years", ">50", "> 50"], Decimal(50)),
        **dict.fromkeys(["less  than 1 year", "<2", "1,0", None]),
    }
    assert (
        evaluate_expressions(spark, expected, numbers.parse_years("text")) == expected
    )


def test_percent_rounds_exact_fraction(spark):
    pairs = [
        (part, whole) for whole in (1, 3, 160, 800, 4_000) for part in range(whole + 1)
    ] + [(10**13 - 1, 10**13)]
    df = create_dataframe(spark, "part long, whole long", pairs).select(
        numbers.percent(F.col("part"), F.col("whole"))
    )
    assert [row[0] for row in df.collect()] == [
        round_to_cents(Decimal(100 * part) / whole) for part, whole in pairs
    ]


@pytest.mark.parametrize(
    "total, count",
    [
        ("99.99", 20_000),
        ("0.01", 2),
        ("-0.01", 2),
        ("4999999999.99", 10**12),
        ("9999999999999990000000000", 10**12),
    ],
)
def test_mean_avoids_double_rounding(spark, total, count):
    cents = abs(Fraction(total)) * 100 / count
    expected = Decimal(int(cents + Fraction(1, 2))).copy_sign(Decimal(total)) / 100
    df = create_dataframe(
        spark, "total decimal(38,2), n long", [(Decimal(total), count)]
    )
    means = [
        numbers.rounded_mean(df.total, df.n),
        F.round(numbers.safe_divide(df.total, df.n), 2),
    ]
    assert df.select(means).first() == (expected, expected)


def test_list_splitting_and_trimming_match_python_reference(spark):
    texts = generate_random_strings(
        ["Python", "NA", "é", ";", ";", " ", " ", "\t", "\n", "\u00a0"], longest=8
    )
    reference_fns = {
        lists.stripped_items: lambda text: [
            item.strip() for item in text.split(";") if item.strip()
        ],
        lists.list_items: lambda text: [
            item.strip(" ") for item in text.split(";") if item.strip(" ")
        ],
        lists.item_set: lambda text: sorted(technologies(text)),
        lists.has_any_item: lambda text: bool(technologies(text)),
        has_real_technology: lambda text: bool(technologies(text) - {"NA"}),
        lambda column: lists.has_item(column, "Python"): lambda text: "Python"
        in technologies(text),
        lambda column: item_tokens("u", lists.item_set(column)): lambda text: sorted(
            f"u={t}" for t in technologies(text)
        ),
    }
    actual = evaluate_expressions(
        spark, texts, *(spark_fn("text") for spark_fn in reference_fns)
    )
    assert actual == {
        text: tuple(reference_fn(text) for reference_fn in reference_fns.values())
        for text in texts
    }


def test_null_list_parses_to_empty_array(spark):
    assert evaluate_expressions(
        spark, [None], lists.stripped_items("text"), lists.list_items("text")
    ) == {None: ([], [])}


def test_row_key_avoids_concatenation_collisions(spark):
    rows = list(product([None, "", "-", "1:a", "a", "0:"], repeat=2))
    assert create_dataframe(spark, "a string, b string", rows).select(
        row_key("a", "b")
    ).distinct().count() == len(rows)
