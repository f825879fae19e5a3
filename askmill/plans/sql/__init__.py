"""Reference DuckDB SQL for the named queries, run against views named after the input tables.

These statements are not optimized for scale, which makes them an independent check of the Spark plans.
A ``-- uses: a, b`` directive on the first line lists other files in this package that the statement reads as CTEs.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_DIRECTIVE = re.compile(r"-- uses: (.+)")


def _read(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(statement: str) -> list[str]:
    directive = _USES_DIRECTIVE.match(statement)
    direct_deps = directive[1].split(", ") if directive else []
    return list(
        dict.fromkeys(
            name
            for dep in direct_deps
            for name in (*_resolve_dependencies(_read(dep)), dep)
        )
    )


def with_dependencies(statement: str) -> str:
    """Return the statement with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read(name)})" for name in _resolve_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def has_statement(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    return with_dependencies(_read(name))
