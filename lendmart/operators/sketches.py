"""Single-pass approximations using fixed-size sketches, for aggregates whose exact result would shuffle every value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit

from lendmart.functions.dates import month_from_index, month_index
from lendmart.functions.sql import (
    quote_identifier,
    literal,
    aliased_exprs,
    string_array_literal,
)
from lendmart.operators.frames import column_names_df, union_all

# 2^14 buckets give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14
# Quantiles are within 1/2000 of their true rank.
QUANTILE_ACCURACY = 2000
PERCENTILES = (5, 25, 50, 75, 95, 99)

# Merge global sketches in two stages via this many groups, so no single task receives a sketch from every other task.
_MERGE_GROUP = "spark_partition_id() % 256 AS merge_group"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact row and blank counts and an approximate count of distinct non-null values for each column.

    Values are hashed into buckets, and each bucket keeps only its minimum hash. The higher the cardinality, the less
    of the hash range lies below those minima. Unlike Spark's built-in sketches, this is a plain aggregation that
    supports code generation, which matters with dozens of columns.
    """
    hash_bits = 64 - DISTINCT_PRECISION
    num_buckets = 2**DISTINCT_PRECISION
    hashes = ", ".join(
        _value_hash(quote_identifier(name), data_type) for name, data_type in df.dtypes
    )
    bucket_minima = (
        df.selectExpr(f"posexplode(array({hashes})) AS (place, hash)")
        .groupBy("place", expr(f"shiftright(hash, {hash_bits})"))
        .agg(
            *aliased_exprs(
                row_count="count(*)",
                filled="count_if(hash <> 0)",
                least=f"min(hash & {2**hash_bits - 1}) / {2**hash_bits}",
            )
        )
        .selectExpr(
            f"{string_array_literal(df.columns)}[place] AS column_name",
            "row_count",
            "filled",
            "least",
        )
    )
    # Maximum-likelihood estimate: non-empty buckets divided by the fraction of the hash range below the minima.
    fraction_below_minima = (
        f"(coalesce(sum(least), 0) + {num_buckets} - count(least)) / {num_buckets}"
    )
    aggregates = aliased_exprs(
        row_count="coalesce(sum(row_count), 0)",
        blank_count="coalesce(sum(row_count - filled), 0)",
        approx_distinct=f"bigint(round(count(least) / ({fraction_below_minima})))",
    )
    return (
        union_all([bucket_minima, column_names_df(df)])
        .groupBy("column_name")
        .agg(*aggregates)
    )


def _value_hash(column: str, data_type: str) -> str:
    """Build a SQL hash expression: null for null, 0 for the empty string, and an odd number for anything else."""
    empty_case = f"WHEN {column} = '' THEN 0L" if data_type == "string" else ""
    return (
        f"CASE {empty_case} WHEN {column} IS NOT NULL THEN xxhash64({column}) | 1 END"
    )


def approx_quantiles(
    df: DataFrame,
    key: str,
    metrics: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Return an ``estimate`` and exact ``value_count`` per group, metric and percentile, omitting all-null metrics."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    summaries = ", ".join(
        f"""struct(
            {literal(metric)} AS metric,
            count({quote_identifier(metric)}) AS value_count,
            percentile_approx(double({quote_identifier(metric)}), array({fractions}), {QUANTILE_ACCURACY}) AS estimates)"""
        for metric in metrics
    )
    groups = (
        df.groupBy(key)
        .agg(*aliased_exprs(summaries=f"array({summaries})"))
        .select(key, inline("summaries"))
    )
    estimates = groups.selectExpr("*", "posexplode(estimates) AS (place, estimate)")
    percentile = expr(f"array({', '.join(map(str, percentiles))})[place] AS percentile")
    return estimates.select(key, "metric", percentile, "value_count", "estimate")


def estimate_active_profiles(loans: DataFrame) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative distinct borrower profiles from monthly HLL sketches."""
    valid_loans = loans.filter(
        "borrower_profile_key IS NOT NULL AND issue_month IS NOT NULL"
    )
    monthly_sketches = valid_loans.groupBy(
        month_index("issue_month").alias("month")
    ).agg(
        *aliased_exprs(
            loan_count="count(*)",
            sketch=f"hll_sketch_agg(borrower_profile_key, {DISTINCT_PRECISION})",
        )
    )

    def build_estimate_sql(lookback: str) -> str:
        return f"hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY month RANGE {lookback} PRECEDING))"

    estimates = aliased_exprs(
        month_profiles="hll_sketch_estimate(sketch)",
        trailing_profiles=build_estimate_sql("11"),
        cumulative_profiles=build_estimate_sql("UNBOUNDED"),
    )
    return monthly_sketches.select(
        month_from_index("month").alias("period_month"), "loan_count", *estimates
    )


def find_frequent_profiles(loans: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return estimated counts for every profile with at least ``min_share`` of the loans, and none below half of that.

    The sketch's error is less than a quarter of ``min_share`` regardless of row order, so the threshold is set at
    three quarters of it.
    """
    max_items_tracked = int(20 / min_share)
    k = int(2 / min_share)
    partial_sketches = (
        loans.filter("borrower_profile_key IS NOT NULL")
        .groupBy(expr(_MERGE_GROUP))
        .agg(
            *aliased_exprs(
                loans="count(*)",
                sketch=f"approx_top_k_accumulate(borrower_profile_key, {max_items_tracked})",
            )
        )
    )
    # Grouping by a constant returns no rows for an empty table, where there would be no sketch to read.
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k})"
    )
    merged = partial_sketches.groupBy(lit(True)).agg(
        *aliased_exprs(total_loans="sum(loans)", top=top_k_expr)
    )
    top_profiles = merged.selectExpr(
        "inline(top) AS (borrower_profile_key, approx_loans)", "total_loans"
    )
    return top_profiles.filter(f"approx_loans >= {0.75 * min_share}D * total_loans")
