"""Reference DuckDB SQL for each job with a deterministic result. The tests compare job output against it.

A SQL file can select from another by name, or from ``other(source)`` to run that query against
``source`` instead of ``inspections``.
"""

import re
from functools import cache
from importlib.resources import files

from forkcast.functions.text import WHITE_SPACE


@cache
def _load_statements() -> dict[str, str]:
    sql_files = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for sql_file in sql_files
    }


def _add_cte(name: str, ctes: dict[str, str]) -> None:
    """Add the statement ``name`` to ``ctes``, after its dependencies."""
    if name in ctes or name not in _load_statements():
        return

    def resolve_reference(match: re.Match) -> str:
        keyword, table, source = match.groups()
        if source is None or table not in _load_statements():
            _add_cte(table, ctes)
            return match[0]
        _add_cte(source, ctes)
        return f"{keyword} ({_build_cte_query(table, {'inspections': f'SELECT * FROM {source}'})})"

    ctes[name] = re.sub(
        r"\b(FROM|JOIN) (\w+)(?:\((\w+)\))?",
        resolve_reference,
        _load_statements()[name],
    )


def _build_cte_query(name: str, ctes: dict[str, str]) -> str:
    _add_cte(name, ctes)
    cte_clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{statement}\n)"
        for cte_name, statement in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"


def expected_sql(name: str) -> str:
    """Return the reference query ``name`` as a single self-contained statement over the input tables."""
    if name not in _load_statements():
        raise KeyError(name)
    whitespace_expr = " || ".join(f"chr({ord(char)})" for char in WHITE_SPACE)
    return _build_cte_query(name, {}).replace("$white_space", whitespace_expr)
