"""A small, skewed dataset in which nearly every row is an edge case and one hot key holds a third of the rows.

All names, answers and malformed values are synthetic.
"""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from random import Random

from tallystar.schema import CHOICE_COLUMNS, USED, WANTED
from tallystar.sources.fields import FIELD_HEADERS

COUNTRIES = {
    3: "Aland",
    4: "aland",
    9: "NA",
    11: 'Co, "the"\\ 🏝',
    12: "～land",
    13: "Two\r\nlines",
    40: "x" * 255,
}
EMPLOYMENTS = {1: "Paid;Studying", 5: "NA", 6: "Unused"}
ROLES = {2: "Builder", 7: "NA", 8: "Café coder", 20: "Cafe\u0301 coder"}

ITEMS = [
    "Python",
    "python",
    "MicroPython",
    " Python ",
    "Python\u00a0",
    "PXQ",
    "Pavolin",
    "Q9",
    "NA",
    "",
    " ",
    "🐍",
    "É",
]
SALARIES = [
    "0",
    "-1",
    "-10000.01",
    "0.01",
    "50000",
    "50000.01",
    "61234.56",
    "9999999999999.99",
    "-9999999999999.99",
]
YEARS = ["-1", "0", "0.5", "1", "2", "4.99", "30", "99999999.99"]
ANSWERS = [None, "", "NA", "na", " padded ", 'a "b", \\c', "line\nbreak", "25 to 34"]

RAW_IDS = [
    None,
    "",
    " ",
    "+5",
    "005",
    "5",
    "-5",
    "1_000",
    "1__0",
    "_1",
    "12.0",
    "R-7",
    "\u00a07\x1f",
    "٣",
    "\x015",
]
RAW_SALARIES = [
    None,
    "",
    "NA",
    "NaN",
    "52k",
    "$1,234.565",
    "$ 5",
    "5.2e4",
    ".5",
    "5.",
    "_1_0",
    "-0.005",
    "52 000",
    "7",
]
RAW_YEARS = [
    None,
    "\t",
    "NA",
    "Less than 1 year",
    " <1",
    "> 50",
    "MORE than 50 years",
    "1,0",
    "$5",
    "3",
    "-2",
    "1e2",
]
RAW_NAMES = [
    None,
    "\u3000",
    "NA",
    " Aland\u2003",
    "Aland\u200b",
    "Newland",
    "Builder",
    "Paid;Studying",
    'q"\n,',
    "🏝",
]
OVERSIZED_VALUES = [
    {"response_id": str(2**63)},
    {"converted_comp_yearly": "9999999999999.995"},
    {"years_code": "1e8"},
    {"age": "a" * 101},
    {"main_branch": "🏝" * 256},
    {"response_id": "junk", "dev_type": "d" * 256},
    {"response_id": "junk", "age": "a" * 101},
    {
        "response_id": str(-(2**63)),
        "converted_comp_yearly": "9999999999999.994",
        "age": f" {'🏝' * 100} ",
    },
]


def _skewed_choice(rng: Random, hot_value: object, other_values: list) -> object:
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _random_list_answer(rng: Random) -> str | None:
    if rng.random() < 0.01:
        return ";".join(["Python", *(f"Rare {rng.randrange(400)}" for _ in range(90))])
    return _skewed_choice(
        rng,
        "Q9;Python",
        [None, *(";".join(rng.choices(ITEMS, k=size)) for size in range(7))],
    )


def _decimal(text: str | None) -> Decimal | None:
    return Decimal(text) if text else None


def _random_fact(rng: Random, response_id: int | None) -> dict:
    return {
        "response_id": response_id,
        "country_id": _skewed_choice(rng, 3, list(COUNTRIES)[:-1]),
        "employment_id": rng.choice([None, 1, 5]),
        "dev_type_id": _skewed_choice(rng, 2, [None, *ROLES]),
        "converted_comp_yearly": _decimal(
            _skewed_choice(rng, "50000", [None, None, *SALARIES])
        ),
        "years_of_experience": _decimal(_skewed_choice(rng, "5", [None, *YEARS])),
        USED: _random_list_answer(rng),
        WANTED: _random_list_answer(rng),
        **{name: _skewed_choice(rng, None, ANSWERS) for name in CHOICE_COLUMNS},
    }


def _random_facts(rng: Random) -> list[dict]:
    facts = [
        _random_fact(rng, response_id) for response_id in [*range(-20, 380), 2**63 - 1]
    ]
    facts[0] |= {"country_id": 40, "converted_comp_yearly": Decimal(1)}
    facts[1] |= {"country_id": 99}
    facts[2] |= {"employment_id": 99, "dev_type_id": 99}
    overlapping_answers = [
        ";".join("ABCDEFGHIJKL"[start // 2 : (start + 1) // 2 + 2])
        for start in range(14)
    ]
    base_fact = facts[3] | {"converted_comp_yearly": Decimal(77)}
    return facts + [
        base_fact | {"response_id": 1000 + (7 * i) % 15, USED: used}
        for i, used in enumerate(overlapping_answers)
    ]


def _fields(rng: Random) -> dict:
    return {
        "response_id": _skewed_choice(
            rng, "0", [rng.choice(RAW_IDS), *map(str, rng.sample(range(500), 2))]
        ),
        "country": _skewed_choice(rng, "Aland", [*RAW_NAMES, *COUNTRIES.values()]),
        "employment": rng.choice(RAW_NAMES),
        "dev_type": rng.choice(RAW_NAMES),
        "converted_comp_yearly": rng.choice([*RAW_SALARIES, *SALARIES]),
        "years_code": rng.choice(RAW_YEARS),
        USED: _random_list_answer(rng),
        WANTED: _random_list_answer(rng),
        **{name: rng.choice(ANSWERS) for name in CHOICE_COLUMNS},
    }


def _oversized_row(rng: Random, case_index: int) -> dict:
    return (
        _fields(rng)
        | {"response_id": "1", "country": "Aland"}
        | OVERSIZED_VALUES[case_index]
    )


def _current_rows(rng: Random, include_oversized: bool) -> list[dict]:
    start = datetime(2025, 3, 3, tzinfo=timezone.utc)
    rows = []
    for batch_no in (1, 2, 4, 7):
        batch_rows = [_fields(rng) for _ in range(90)] + (
            [_oversized_row(rng, batch_no)] if include_oversized else []
        )
        for row in batch_rows:
            offset_hours = rng.choice([None, 0, 0, 23, 168, -1, -400])
            submitted_at = (
                None
                if offset_hours is None
                else start + timedelta(weeks=batch_no, hours=offset_hours)
            )
            rows.append(
                row
                | {
                    "batch_no": batch_no,
                    "submitted_at": submitted_at,
                    "language_have_worked_with": row[USED],
                }
            )
        rows += [row | {"batch_no": batch_no} for row in rng.sample(rows, 10)]
    return [row | {"row_no": 3 * i} for i, row in enumerate(rows)]


def _legacy_rows(rng: Random) -> list[dict]:
    legacy_names = {
        "dev_type": "dev_type_name",
        "converted_comp_yearly": "converted_comp",
        "years_code": "years_code_pro",
    }
    rows = [
        {legacy_names.get(name, name): value for name, value in row.items()}
        | {"batch_no": batch_no, "years_code_professional": rng.choice(RAW_YEARS)}
        for batch_no in range(len(OVERSIZED_VALUES))
        for row in [_oversized_row(rng, batch_no), *(_fields(rng) for _ in range(20))]
    ]
    return [row | {"row_no": i} for i, row in enumerate(rows)]


def _csv_text(rng: Random, records: list[dict]) -> str:
    columns = [
        (field, rng.choice(headers))
        for field, headers in FIELD_HEADERS.items()
        if rng.random() < 0.9
    ]
    columns += rng.sample(
        [
            ("age", "Extra"),
            ("age", "country"),
            ("age", "EdLevel"),
            ("age", "YearsCodePro"),
        ],
        2,
    )
    rng.shuffle(columns)
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(header for _, header in columns)
    for record in records:
        values = [record[field] for field, _ in columns]
        writer.writerows(
            rng.choice(
                [[values]] * 5 + [[values[:4]], [[*values, "surplus"]], [[], values]]
            )
        )
    return rng.choice(["", "\ufeff"]) + rng.choice(
        [buffer.getvalue(), buffer.getvalue().rstrip("\r\n")]
    )


def csv_contents() -> list[str]:
    """Return CSV file contents covering header variants, line endings, ragged rows and oversized values."""
    rng = Random(7)
    contents = [
        "",
        "\ufeff",
        "ResponseId,Country",
        "ResponseId,Country\r\n\r\n",
        "Other\n1\n",
        "Country\n \n,\n",
    ]
    contents += [_csv_text(rng, [_fields(rng) for _ in range(12)]) for _ in range(12)]
    contents += [
        _csv_text(rng, [_oversized_row(rng, i), _fields(rng)])
        for i in range(len(OVERSIZED_VALUES))
    ]
    return [*contents, contents[8]]


def _staged_facts(rng: Random) -> list[dict]:
    batch_overrides = [
        {},
        {"response_id": None},
        {"response_id": 371},
        {"country_id": None},
        {"country_id": 99, "dev_type_id": 99, "response_id": None},
        {"converted_comp_yearly": Decimal(-(10**13))},
        {"years_of_experience": Decimal(10**8)},
        {"age": " " * 101},
        {"age": "🏝" * 100, "ed_level": "e" * 255},
    ]
    rows = [
        _random_fact(rng, response_id)
        | (overrides if response_id == 370 else {})
        | {"batch_no": batch_no}
        for batch_no, overrides in enumerate(batch_overrides)
        for response_id in range(370, 395 - batch_no)
    ]
    return [*rows, rows[30]]


def edge_case_tables(oversized_export: bool = False) -> dict[str, list]:
    """Return rows for every input table. With ``oversized_export``, the current export also exceeds column limits."""
    rng = Random(1)
    members = [
        (1, "A"),
        (1, "A"),
        (1, "B"),
        (None, "b"),
        (None, "B "),
        (2, None),
        (3, None),
        (4, "🏝" * 256),
    ]
    return {
        "dim_country": list(COUNTRIES.items()),
        "dim_employment": list(EMPLOYMENTS.items()),
        "dim_developer_type": list(ROLES.items()),
        "fact_responses": _random_facts(rng),
        "survey_rows": _current_rows(rng, oversized_export),
        "survey_legacy_rows": _legacy_rows(rng),
        "survey_files": [
            (5 * i, f"{i}.csv", text) for i, text in enumerate(csv_contents())
        ],
        "fact_staged": _staged_facts(rng),
        "dim_staged": [
            (1, "employment", "A"),
            *((member_id, "country", name) for member_id, name in members),
        ],
    }
