"""Helpers for writing SQL expression strings, which Spark builds far faster than long chains of Column calls."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote_identifier(name: str) -> str:
    """Quote a column or table name."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(values: Iterable[str]) -> str:
    """Build a SQL ``array<string>`` literal, which may be empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def array_positions(names: str, targets: str) -> str:
    """Build SQL for the zero-based index of each element of ``targets`` in the array ``names``, or -1 if not found.

    ``names`` is bound to a lambda variable first. Otherwise Spark would re-evaluate it for every target element.
    """
    return f"transform(array({names}), bound -> transform({targets}, name -> int(array_position(bound, name)) - 1))[0]"


def row_hash(columns: Iterable[str], seed: int = 0) -> str:
    """Build SQL for a 64-bit row hash. Spark's hash skips nulls, so a null flag for each column is hashed as well."""
    quoted_cols = [quote_identifier(column) for column in columns]
    return f"xxhash64({', '.join([str(seed), *quoted_cols, *(f'{col} IS NULL' for col in quoted_cols)])})"


def aliased_exprs(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword: ``aliased_exprs(loans="count(*)")`` gives ``count(*) AS loans``."""
    return [
        expr(f"{expression} AS {quote_identifier(name)}")
        for name, expression in expressions.items()
    ]
