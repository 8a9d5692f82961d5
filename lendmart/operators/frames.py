"""Helpers for combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, lit

from lendmart.functions.sql import (
    quote_identifier,
    literal,
    aliased_exprs,
    string_array_literal,
)

AUDIT_COLUMNS = ("staged_at", "dwh_loaded_at", "fx_enriched_at", "mart_loaded_at")


def with_audit_timestamp(
    df: DataFrame, column: str, timestamp: datetime | None = None
) -> DataFrame:
    """Add an audit column with the build timestamp, which defaults to the current time."""
    return df.withColumn(
        column, current_timestamp() if timestamp is None else lit(timestamp)
    )


def drop_audit_columns(df: DataFrame) -> DataFrame:
    """Drop the audit columns, which differ between rebuilds of a table from the same input."""
    return df.drop(*AUDIT_COLUMNS)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` with the name of each row's source DataFrame."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label_column}", "*")
        for name, df in dfs.items()
    )


def column_names_df(df: DataFrame) -> DataFrame:
    """Return one row per ``column_name``, so that per-column results can list every column even for an empty table."""
    return df.sparkSession.sql(
        f"SELECT explode({string_array_literal(df.columns)}) AS column_name"
    )


def cross_join_all(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with disjoint columns into one row."""
    combined = union_all(single_row_dfs)
    return combined.agg(
        *aliased_exprs(
            **{
                column: f"max({quote_identifier(column)})"
                for column in combined.columns
            }
        )
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quote_identifier(key)} <=> {quote_identifier(alias)}"
        for key, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )


def collect_distinct_values(df: DataFrame, column: Column | str) -> list:
    """Collect the distinct values of a low-cardinality column, such as years or partition numbers, to the driver."""
    return [row[0] for row in df.select(column).distinct().collect()]


def isin_null_safe(column: Column | str, values: list) -> Column:
    """Build an ``isin`` filter that supports predicate pushdown and matches null if ``values`` contains None."""
    column = col(column) if isinstance(column, str) else column
    predicate = column.isin([value for value in values if value is not None])
    return predicate | column.isNull() if None in values else predicate
