"""The twelve raw response fields and their header aliases across survey editions."""

from __future__ import annotations

import re
from collections.abc import Collection

# Accepted CSV headers for each field, in priority order.
FIELD_HEADERS = {
    "response_id": ("ResponseId", "ResponseID"),
    "country": ("Country",),
    "employment": ("Employment",),
    "dev_type": ("DevType", "DevTypeName"),
    "converted_comp_yearly": ("ConvertedCompYearly", "ConvertedComp"),
    "years_code": ("YearsCode", "YearsCodePro", "YearsCodeProfessional"),
    "language_worked_with": ("LanguageHaveWorkedWith", "LanguageWorkedWith"),
    "language_want_to_work_with": ("LanguageWantToWorkWith",),
    "age": ("Age",),
    "remote_work": ("RemoteWork",),
    "ed_level": ("EdLevel",),
    "main_branch": ("MainBranch",),
}


def resolve_source_columns(columns: Collection[str]) -> dict[str, str | None]:
    """Map each field to its first header alias found in ``columns``, either verbatim or in snake case.

    Columns are resolved once per table. A blank value in the resolved column does not fall back to another alias.
    """
    source_columns = {}
    for field, headers in FIELD_HEADERS.items():
        candidates = (
            name for header in headers for name in (header, _snake_case(header))
        )
        source_columns[field] = next(
            (name for name in candidates if name in columns), None
        )
    return source_columns


def _snake_case(header: str) -> str:
    return re.sub(r"(?<=[a-z])(?=[A-Z])", "_", header).lower()
