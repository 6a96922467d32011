"""Reference implementations of the built-in queries in DuckDB SQL.

``sql/<query>.sql`` reads the input tables as views of the same name. The ``{{name}}`` placeholder
references another statement or a fragment in ``sql/shared``, and ``{{white_space}}`` expands to the
characters that trimming removes. The tests compare each query with its reference statement.
"""

from __future__ import annotations

import re
from pathlib import Path

from twinslot.functions.text import WHITE_SPACE

_SQL_DIR = Path(__file__).resolve().parent / "sql"
_CTE_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")
_WHITE_SPACE_SQL = " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE)


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    return expand_ctes(_read_sql_file(name))


def expand_ctes(template: str) -> str:
    """Expand ``template`` into a single statement, with each dependency as a CTE."""
    ctes: dict[str, str] = {}

    def resolve_placeholders(sql: str) -> str:
        sql = sql.replace("{{white_space}}", _WHITE_SPACE_SQL)
        for name in _CTE_PLACEHOLDER_PATTERN.findall(sql):
            if name not in ctes:
                ctes[name] = resolve_placeholders(_read_sql_file(name))
        return _CTE_PLACEHOLDER_PATTERN.sub(r"\1", sql)

    ctes["result"] = resolve_placeholders(template)
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM result"


def _read_sql_file(name: str) -> str:
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    return path.read_text(encoding="utf-8")
