"""Decorator that defines the calling convention for this package's column functions."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql.functions import col


def column_function(build: Callable[..., Column]) -> Callable[..., Column]:
    """Let a function accept column names for its positional Column arguments, like Spark's built-in functions.

    Each step in building an expression is a JVM call, and the total overhead can exceed a small query's runtime.
    When all positional arguments are names, the expression is cached by those names and the keyword options.
    """

    def build_expr(*columns: Column | str, **options: object) -> Column:
        return build(
            *(col(column) if isinstance(column, str) else column for column in columns),
            **options,
        )

    cached_build_expr = lru_cache(build_expr)

    @wraps(build)
    def wrapper(*columns: Column | str, **options: object) -> Column:
        is_cacheable = all(isinstance(column, str) for column in columns)
        return (cached_build_expr if is_cacheable else build_expr)(*columns, **options)

    return wrapper
