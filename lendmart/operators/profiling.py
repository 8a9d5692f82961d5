"""Profiles and checks that apply to any table. Counts over an empty table are 0, never null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, count, desc, expr, lit

from lendmart.functions.sql import (
    row_hash,
    quote_identifier,
    literal,
    aliased_exprs,
    string_array_literal,
)
from lendmart.operators.frames import (
    column_names_df,
    cross_join_all,
    union_all,
    drop_audit_columns,
)
from lendmart.operators.ranking import with_exclusive_running_total
from lendmart.operators.sampling import top_per_group


def summarize(df: DataFrame) -> DataFrame:
    """Return one row with the table's column names, column count and row count."""
    names = literal(",".join(df.columns))
    return df.agg(
        *aliased_exprs(
            column_names=names, column_count=str(len(df.columns)), row_count="count(*)"
        )
    )


def row_counts(**tables: DataFrame) -> DataFrame:
    """Return one row with each table's row count, in a column named after its keyword argument."""
    return cross_join_all(
        *(df.agg(count("*").alias(name)) for name, df in tables.items())
    )


def coverage_aggregates(column: str) -> list[Column]:
    """Return aggregates for the row count and the range of a date or period column. Strings compare by code point."""
    period = quote_identifier(column)
    return aliased_exprs(
        row_count="count(*)",
        min_period=f"string(min({period}))",
        max_period=f"string(max({period}))",
    )


def coverage(df: DataFrame, column: str) -> DataFrame:
    """Return one row with ``row_count``, ``min_period`` and ``max_period``."""
    return df.agg(*coverage_aggregates(column))


def null_counts(
    df: DataFrame, columns: Sequence[str] | None = None, also: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per column with its ``null_count``. Aggregates in ``also`` share the scan and repeat on each row."""
    counts = ", ".join(
        f"struct({literal(column)} AS column_name, count_if({quote_identifier(column)} IS NULL) AS null_count)"
        for column in columns or df.columns
    )
    totals = df.agg(expr(f"array({counts}) AS _counts"), *also)
    return totals.selectExpr("inline(_counts)", "* EXCEPT (_counts)")


def control_totals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with each column's exact sum as ``total_<column>``, for reconciling layers or systems."""
    return df.agg(
        *aliased_exprs(
            **{
                f"total_{column}": f"sum({quote_identifier(column)})"
                for column in columns
            }
        )
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per value of a code column, with ``position`` 1 for the most frequent. Ties sort by value, nulls last."""
    counts = df.groupBy(column).agg(*aliased_exprs(row_count="count(*)"))
    ranked = with_exclusive_running_total(
        counts, [desc("row_count"), asc_nulls_last(column)], lit(1)
    )
    return ranked.withColumn("position", expr("int(total_before + 1)")).drop(
        "total_before"
    )


def column_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per ``column_name`` and ``value`` (cast to string), using a single scan.

    Multiple ``count(DISTINCT ...)`` calls would copy every full-width row once per column; these rows have two fields.
    """
    values = ", ".join(f"string({quote_identifier(column)})" for column in columns)
    counts = (
        df.selectExpr(f"posexplode(array({values})) AS (place, value)")
        .groupBy("place", "value")
        .count()
    )
    return counts.selectExpr(
        f"{string_array_literal(columns)}[place] AS column_name",
        "value",
        "count AS row_count",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact counts of its distinct non-null values and its null or ``''`` rows."""
    values = union_all([column_value_counts(df, df.columns), column_names_df(df)])
    return values.groupBy("column_name").agg(
        *aliased_exprs(
            distinct_count="count(value)",
            blank_count="coalesce(sum(if(value <> '', 0, row_count)), 0)",
        )
    )


def top_values(df: DataFrame, columns: Sequence[str], size: int = 10) -> DataFrame:
    """Return each column's most frequent values, including null. Ties sort by code point, nulls last."""
    order_by = [desc("row_count"), asc_nulls_last("value")]
    return top_per_group(
        column_value_counts(df, columns), ["column_name"], order_by, size
    )


def count_row_occurrences(df: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Count the ``copies`` of each distinct row, ignoring audit columns and including ``extra_keys`` in the output.

    Rows are grouped by a 128-bit hash, so 16 bytes are shuffled instead of the full row. The probability of any
    hash collision among a trillion distinct rows is about 1 in 10^15.
    """
    data_columns = drop_audit_columns(df).columns
    hash_keys = aliased_exprs(
        _high=row_hash(data_columns, seed=1), _low=row_hash(data_columns, seed=2)
    )
    return (
        df.groupBy(*hash_keys, *extra_keys)
        .agg(*aliased_exprs(copies="count(*)"))
        .drop("_high", "_low")
    )


def duplicate_counts(df: DataFrame) -> DataFrame:
    """Return one row counting exact duplicates, without removing them. Three identical rows count as 2 duplicates."""
    total = "coalesce(sum(copies), 0)"
    return count_row_occurrences(df).agg(
        *aliased_exprs(
            total_rows=total,
            distinct_rows="count(*)",
            duplicate_rows=f"{total} - count(*)",
        )
    )
