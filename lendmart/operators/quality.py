"""Data quality reports for each warehouse layer. A report scans its table once and returns findings without raising."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, when

from lendmart.concurrency import map_concurrently
from lendmart.datasets import Dataset
from lendmart.functions.dates import month_from_parts, strict_month_index
from lendmart.functions.numbers import is_number, to_decimal
from lendmart.functions.sql import aliased_exprs
from lendmart.functions.text import fold
from lendmart.operators import profiling
from lendmart.operators.frames import cross_join_all, union_with_label
from lendmart.operators.fx import RATE_FOUND, RATE_MISSING
from lendmart.operators.marts import INDICATORS
from lendmart.operators.sampling import sample_distinct

COERCION_FAILED = "obs_value_raw IS NOT NULL AND obs_value IS NULL"

# Each mart's month column and the metrics where nulls matter to downstream consumers.
MART_CHECKS = {
    "portfolio": (
        "issue_month",
        [
            "total_loan_amount_aud",
            "avg_applied_usd_to_aud",
            "bad_loan_count",
            "avg_dti",
        ],
    ),
    "macro": ("period_month", INDICATORS),
    "executive": (
        "issue_month",
        ["unemployment_rate", "business_turnover_index", "total_loan_amount_aud"],
    ),
}


class QualityError(RuntimeError):
    """Raised when a quality check fails, such as when a build drops or duplicates rows."""


def require(report: DataFrame, condition: str) -> None:
    """Raise ``QualityError`` unless every row of a report meets the SQL ``condition``."""
    failing_row = report.filter(f"({condition}) IS NOT TRUE").first()
    if failing_row is not None:
        raise QualityError(f"Expected {condition}, but found {failing_row.asDict()}.")


def find_frequency_column(raw: DataFrame) -> str | None:
    """Return the name of the frequency code column, if any. If both exist, ``frequency`` is only the label of ``freq``."""
    return next(
        (column for column in ("freq", "frequency") if column in raw.columns), None
    )


def frequency_counts(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per frequency code for each table that has a frequency column."""
    codes = {
        name: raw.selectExpr(f"{column} AS freq_code")
        for name, raw in raw_tables.items()
        if (column := find_frequency_column(raw))
    }
    spark = next(iter(raw_tables.values())).sparkSession
    counts = map_concurrently(
        spark, lambda df: profiling.value_counts(df, "freq_code"), codes.values()
    )
    return union_with_label(dict(zip(codes, counts)), "table_name")


def raw_report(raw: DataFrame) -> DataFrame:
    """Summarize a raw table in one row: columns, row count, period range, and null and non-numeric value counts."""
    row_count, *period_range = profiling.coverage_aggregates("time_period")
    return raw.agg(
        lit(",".join(raw.columns)).alias("column_names"),
        row_count,
        lit(find_frequency_column(raw)).cast("string").alias("freq_column"),
        *period_range,
        *aliased_exprs(null_values="count_if(obs_value IS NULL)"),
        (count("obs_value") - count(to_decimal("obs_value", scale=0))).alias(
            "non_numeric_values"
        ),
    )


def coercion_preview(raw: DataFrame, size: int = 5) -> DataFrame:
    """Return a sample of distinct raw values with the result of casting each to a whole number."""
    values = sample_distinct(raw.filter("obs_value IS NOT NULL"), "obs_value", size)
    return values.withColumn("whole_number", to_decimal("obs_value", scale=0))


def find_coercion_failures(staged: DataFrame) -> DataFrame:
    """Return each raw value that failed the numeric cast in staging, with the reason and row count."""
    failures = (
        staged.filter(COERCION_FAILED)
        .groupBy("obs_value_raw")
        .agg(*aliased_exprs(row_count="count(*)"))
    )
    reason = when(is_number("obs_value_raw"), "overflow").otherwise("not_a_number")
    return failures.select("obs_value_raw", reason.alias("reason"), "row_count")


def period_parsing_report(staged: DataFrame) -> DataFrame:
    """Return each distinct frequency and period with its parsed year, parsed month and row count."""
    periods = staged.groupBy("freq_code", "time_period", "period_year", "period_month")
    return periods.agg(*aliased_exprs(row_count="count(*)"))


def find_irregular_periods(staged: DataFrame) -> DataFrame:
    """Find monthly periods that are not a strictly valid ``YYYY-MM``, with the ``mart_month`` each maps to."""
    periods = period_parsing_report(staged.filter("freq_code = 'M'")).filter(
        strict_month_index("time_period").isNull()
    )
    month = month_from_parts("period_year", "period_month")
    return periods.select("time_period", month.alias("mart_month"), "row_count")


def staging_report(staged: DataFrame) -> DataFrame:
    """Summarize a staged table in one row: row count, period range, nulls, coercion failures and duplicates."""
    flags = aliased_exprs(is_null="obs_value IS NULL", failed=COERCION_FAILED)
    return profiling.count_row_occurrences(staged, "time_period", *flags).agg(
        *aliased_exprs(
            row_count="coalesce(sum(copies), 0)",
            min_period="min(time_period)",
            max_period="max(time_period)",
            null_values="coalesce(sum(copies) FILTER (WHERE is_null), 0)",
            coercion_failures="coalesce(sum(copies) FILTER (WHERE failed), 0)",
            duplicate_rows="coalesce(sum(copies - 1), 0)",
        )
    )


def dimension_report(dim: DataFrame) -> DataFrame:
    """Summarize a dimension table in one row: row count, period range and null value count (expected to be 0)."""
    return dim.agg(
        *profiling.coverage_aggregates("time_period"),
        *aliased_exprs(null_values="count_if(obs_value IS NULL)"),
    )


def top_labels(dim: DataFrame, size: int = 10) -> DataFrame:
    """Return the most frequent measure, region and industry labels, skipping columns the table does not have."""
    columns = [
        column
        for column in ("measure_label", "region_label", "industry_label")
        if column in dim.columns
    ]
    return profiling.top_values(dim, columns, size).selectExpr(
        "replace(column_name, '_label') AS dimension",
        "position",
        "value AS label",
        "row_count",
    )


def reconcile_layers(raw: DataFrame, staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Return one row showing whether staging kept every row and publishing dropped only rows with a null value."""
    counts = cross_join_all(
        raw.agg(*aliased_exprs(raw_rows="count(*)")),
        staged.agg(
            *aliased_exprs(
                staged_rows="count(*)", staged_null_values="count_if(obs_value IS NULL)"
            )
        ),
        dim.agg(*aliased_exprs(dim_rows="count(*)")),
    )
    return counts.selectExpr(
        "*",
        "staged_rows = raw_rows AS staging_lossless",
        "dim_rows = staged_rows - staged_null_values AS dim_reconciles",
    )


def code_label_catalog(staged: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each series code's most frequent label and the count of rows labelled otherwise, which a mart would miss."""
    labels = _label_counts(staged, dataset).filter("code IS NOT NULL")
    return labels.groupBy("dimension", "code").agg(
        *aliased_exprs(
            usual_label="min_by(label, struct(-row_count, label)) FILTER (WHERE label IS NOT NULL)",
            label_count="count(label)",
            row_count="sum(row_count)",
            deviating_rows="sum(row_count) - max(if(label IS NULL, 0, row_count))",
        )
    )


def find_label_variants(staged: DataFrame, dataset: Dataset) -> DataFrame:
    """Find labels with multiple variants that differ only in case or padding."""
    labels = _label_counts(staged, dataset).filter("label IS NOT NULL")
    grouped = labels.groupBy("dimension", fold("label").alias("folded_label"))
    return grouped.agg(
        *aliased_exprs(spellings="count(DISTINCT label)", row_count="sum(row_count)")
    ).filter("spellings > 1")


def _label_counts(staged: DataFrame, dataset: Dataset) -> DataFrame:
    pairs = ", ".join(
        f"'{pair.name}', {pair.name}_code, {pair.name}_label" for pair in dataset.series
    )
    labels = staged.selectExpr(
        f"stack({len(dataset.series)}, {pairs}) AS (dimension, code, label)"
    )
    return labels.groupBy("dimension", "code", "label").agg(
        *aliased_exprs(row_count="count(*)")
    )


def grain_report(loans: DataFrame, fact: DataFrame) -> DataFrame:
    """Return one row showing whether conversion kept one row per loan and every issue month is a month start."""
    loan_aggs = aliased_exprs(
        rows_before="count(*)",
        null_months="count_if(issue_month IS NULL)",
        mid_month_loans="count_if(day(issue_month) <> 1)",
    )
    fact_aggs = aliased_exprs(
        rows_after="count(*)", keys_after="count(DISTINCT loan_key)"
    )
    return cross_join_all(loans.agg(*loan_aggs), fact.agg(*fact_aggs)).selectExpr(
        "rows_before",
        "rows_after",
        "keys_after",
        "rows_before = rows_after AND rows_after = keys_after AS grain_kept",
        "null_months",
        "mid_month_loans",
        "null_months + mid_month_loans = 0 AS months_valid",
    )


def fx_report(daily_rates: DataFrame, fact: DataFrame) -> DataFrame:
    """Summarize the AUD loan fact table in one row: rate match counts, date ranges and control totals."""
    is_matched = f"fx_match_status = '{RATE_FOUND}'"
    rate_aggs = aliased_exprs(
        rate_rows="count(*)",
        first_rate_date="min(rate_date)",
        last_rate_date="max(rate_date)",
    )
    fact_aggs = aliased_exprs(
        loan_count="count(*)",
        matched_loans=f"count_if({is_matched})",
        missing_loans=f"count_if(fx_match_status = '{RATE_MISSING}')",
        first_issue_month="min(issue_month)",
        last_issue_month="max(issue_month)",
        first_matched_month=f"min(issue_month) FILTER (WHERE {is_matched})",
        last_matched_month=f"max(issue_month) FILTER (WHERE {is_matched})",
        total_loan_amount_usd="sum(loan_amount_usd)",
        total_loan_amount_aud="sum(loan_amount_aud)",
    )
    return cross_join_all(daily_rates.agg(*rate_aggs), fact.agg(*fact_aggs))


def mart_report(
    portfolio: DataFrame, macro: DataFrame, executive: DataFrame
) -> DataFrame:
    """Return the null count per mart and key metric, with the mart's row count and month range."""
    reports = {}
    for name, mart in {
        "portfolio": portfolio,
        "macro": macro,
        "executive": executive,
    }.items():
        month, metrics = MART_CHECKS[name]
        coverage_aggs = aliased_exprs(
            row_count="count(*)", min_month=f"min({month})", max_month=f"max({month})"
        )
        reports[name] = profiling.null_counts(mart, metrics, also=coverage_aggs)
    return union_with_label(reports, "mart").withColumnRenamed("column_name", "metric")
