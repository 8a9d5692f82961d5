"""DuckDB reference queries, written independently of the Spark code to validate its results.

They are stored in the ``sql`` directory next to the Spark queries, one file per result, and read input tables by name.
A ``${name}`` placeholder expands to the statement in ``name.sql`` as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIRS = (files("lendmart.plans") / "sql", files("lendmart.streaming") / "sql")


def list_statement_names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for sql_dir in _SQL_DIRS
        for file in sql_dir.iterdir()
    )


def render_statement(name: str) -> str:
    """Return the named SQL statement with all placeholders expanded recursively."""
    for sql_dir in _SQL_DIRS:
        if (file := sql_dir / f"{name}.sql").is_file():
            return re.sub(
                r"\$\{(\w+)\}",
                lambda match: f"(\n{render_statement(match[1])})",
                file.read_text(encoding="utf-8"),
            )
    raise KeyError(f"There is no statement named {name}.")
