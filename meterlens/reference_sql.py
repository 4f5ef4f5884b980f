"""Reference SQL kept beside the operators, one ``.sql`` file per query, for tests.

Each file states in plain SQL (DuckDB dialect, tables registered as views under their
names) what one query returns, so tests can compare the Spark plan with an
independent statement of its result.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.glob("*/sql/*.sql"))}


def reference_sql(name: str) -> str:
    """The SQL text for ``name``; KeyError when the query has none.

    ``{{other}}`` in a file stands for the SQL of another query.
    """
    return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m[1]), sql_files()[name].read_text())


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in sql_files()}
