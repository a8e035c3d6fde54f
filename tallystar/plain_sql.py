"""Reference DuckDB SQL for each job with exact results, used as documentation and in tests.

The queries are in ``sql/`` directories next to the jobs. ``{{name}}`` expands to the contents of ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES


def read_plain_sql(name: str) -> str:
    """Return the named query with all includes expanded. It reads from views named after the input tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: read_plain_sql(match[1]), template)
