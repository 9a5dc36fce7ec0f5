"""Reference DuckDB SQL statements that the tests use to verify query results.

Each package stores its statements in `sql/<name>.sql`. They reference the input tables by name and
favour clear correctness over performance. A `-- uses: a, b` directive makes statements `a` and `b`
available as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_PATHS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

# Expansion of the `strip(x)` macro, which trims Unicode whitespace.
_STRIP_WHITESPACE_SQL = (
    r"regexp_replace(\1, '^[\\t-\\r\\x85\\pZ]+|[\\t-\\r\\x85\\pZ]+$', '', 'g')"
)


def has_statement(name: str) -> bool:
    """Return whether the named statement exists."""
    return name in _SQL_PATHS


def load_statement(name: str) -> str:
    """Load the named statement with its dependencies inlined as CTEs.

    An entry `a AS t` substitutes statement `a` for relation `t` in subsequent entries.
    """
    return _compose_with_ctes(name, frozenset())


def _compose_with_ctes(name: str, defined_ctes: frozenset[str]) -> str:
    sql = re.sub(
        r"\bstrip\(([\w.]+)\)",
        _STRIP_WHITESPACE_SQL,
        _SQL_PATHS[name].read_text(encoding="utf-8"),
    )
    ctes = []
    for entry in ", ".join(re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)).split(
        ", "
    ):
        dependency, _, alias = entry.partition(" AS ")
        if dependency and (alias or dependency) not in defined_ctes:
            ctes.append(
                f"{alias or dependency} AS (\n{_compose_with_ctes(dependency, defined_ctes)})"
            )
            defined_ctes |= {alias or dependency}
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})\n"
