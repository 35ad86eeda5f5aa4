"""Plain SQL statements of what the queries return, in DuckDB's dialect, for checking them.

Each lies in the ``sql`` folder beside its query, and expects the exports as views under their own names.
A line ``-- uses: a, b`` makes the statements of those names available to it as common table expressions.
With ``a as b``, the statement ``a`` stands in for the view ``b`` in all that follow.
"""

from __future__ import annotations

import re
from importlib.resources import files

_PACKAGES = ("sources", "ingest", "plans", "ml", "streaming")


def _read_sql(name: str) -> str:
    for package in _PACKAGES:
        file = files("chicane") / package / "sql" / f"{name}.sql"
        if file.is_file():
            return file.read_text(encoding="utf-8")
    raise KeyError(name)


def _find_dependencies(sql: str) -> dict[str, str]:
    used = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name, _, alias in (entry.partition(" as ") for entry in line.split(", ")):
            used |= _find_dependencies(_read_sql(name)) | {
                alias or name: _read_sql(name)
            }
    return used


def with_dependencies(sql: str) -> str:
    """``sql`` together with every statement that it uses."""
    steps = ",\n".join(
        f"{name} AS MATERIALIZED (\n{text})"
        for name, text in _find_dependencies(sql).items()
    )
    return f"WITH {steps}\nSELECT * FROM (\n{sql})" if steps else sql


def load_statement(name: str) -> str:
    """The complete statement of that name."""
    return with_dependencies(_read_sql(name))
