"""Profiles, samples and data quality reports, computed without writing any tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from lendmart.concurrency import map_concurrently
from lendmart.datasets import DATASETS
from lendmart.jobs.layers import SAMPLED_LOANS, SAMPLED_PERIODS
from lendmart.operators import fx, marts, profiling, quality, sampling, sketches
from lendmart.operators.frames import union_with_label
from lendmart.plans.builds import raw_tables, staged_table
from lendmart.plans.inputs import Inputs, union_dataset_reports
from lendmart.sources.storage import checkpoint
from lendmart.sources.warehouse import Warehouse

# Maps each record-level input table to its date or period column.
PERIOD_COLUMNS = {
    "loans": "issue_month",
    "loan_updates": "issue_month",
    "fx_daily": "rate_date",
    **{dataset.raw_table: "time_period" for dataset in DATASETS},
}


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns and row count of each input table."""
    return _union_table_reports(
        _read_record_tables(spark, data_dir), profiling.summarize
    )


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period range covered by each input table."""
    tables = _read_record_tables(spark, data_dir)
    return union_with_label(
        {
            name: profiling.coverage(df, PERIOD_COLUMNS[name])
            for name, df in tables.items()
        },
        "table_name",
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of each input table."""
    return _union_table_reports(
        _read_record_tables(spark, data_dir), profiling.null_counts
    )


def feed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the loan update feed and the daily rates."""
    inputs = Inputs(spark, data_dir)
    return _union_table_reports(
        {name: inputs.table(name) for name in ("loan_updates", "fx_daily")},
        profiling.duplicate_counts,
    )


def raw_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each raw table: columns, row count, period range, and missing or non-numeric values."""
    return _union_table_reports(
        Inputs(spark, data_dir).raw_tables(), quality.raw_report
    )


def profile_raw_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return exact distinct and blank counts for every raw table column, using the warehouse tables if they exist."""
    return _union_table_reports(
        raw_tables(Warehouse(spark, warehouse_dir), Inputs(spark, data_dir)),
        profiling.profile_columns,
    )


def profile_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct and blank counts for every column of the loans table."""
    return profiling.profile_columns(Inputs(spark, data_dir).loans())


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the loans and raw tables, using approximate distinct counts to reduce cost."""
    inputs = Inputs(spark, data_dir)
    return _union_table_reports(
        {"loans": inputs.loans(), **inputs.raw_tables()}, sketches.profile_columns
    )


def approx_loan_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of loan amount, income and debt-to-income per issue year."""
    fact = (
        Inputs(spark, data_dir)
        .loans_in_aud()
        .withColumn("issue_year", year("issue_month"))
    )
    metrics = [
        "loan_amount_usd",
        "loan_amount_aud",
        "annual_income_usd",
        "debt_to_income_ratio",
    ]
    return sketches.approx_quantiles(fact, "issue_year", metrics)


def approx_active_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, trailing twelve-month and cumulative distinct counts of borrower profiles issued a loan."""
    return sketches.estimate_active_profiles(Inputs(spark, data_dir).loans())


def approx_frequent_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the borrower profiles that each account for roughly 0.5% or more of all loans."""
    return sketches.find_frequent_profiles(Inputs(spark, data_dir).loans())


def frequency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw table's rows per frequency code, to show which period formats staging must handle."""
    return quality.frequency_counts(Inputs(spark, data_dir).raw_tables())


def period_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the year and month that staging parses from each distinct frequency and period."""
    inputs = Inputs(spark, data_dir)
    return union_dataset_reports(
        lambda dataset: quality.period_parsing_report(inputs.staged(dataset))
    )


def irregular_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mart month that each malformed or invalid monthly period maps to."""
    inputs = Inputs(spark, data_dir)
    return union_dataset_reports(
        lambda dataset: quality.find_irregular_periods(inputs.staged(dataset))
    )


def sample_periods(
    spark: SparkSession, data_dir: str, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Sample eight distinct periods from each raw table to show their formats."""
    raw_tables = Inputs(spark, data_dir).raw_tables()
    return _union_table_reports(
        raw_tables,
        lambda raw: sampling.sample_distinct(raw, "time_period", SAMPLED_PERIODS, seed),
    )


def coercion_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five raw values per table with the result of coercing them to integers."""
    return _union_table_reports(
        Inputs(spark, data_dir).raw_tables(), quality.coercion_preview
    )


def coercion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values that fail numeric coercion in staging, with the failure reason and count."""
    inputs = Inputs(spark, data_dir)
    return union_dataset_reports(
        lambda dataset: quality.find_coercion_failures(inputs.staged(dataset))
    )


def staging_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run staging and report the data quality of the resulting tables."""
    inputs = Inputs(spark, data_dir)
    return union_dataset_reports(
        lambda dataset: quality.staging_report(inputs.staged(dataset))
    )


def check_staged_duplicates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count exact duplicates per staging table without removing them, using the warehouse table if it exists."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = Inputs(spark, data_dir)
    # The typed columns are derived from the raw strings, so they cannot affect duplicate counts. Skip computing them.
    derived_columns = ("period_year", "period_month", "obs_value")
    return union_dataset_reports(
        lambda ds: profiling.duplicate_counts(
            staged_table(warehouse, inputs, ds).drop(*derived_columns)
        )
    )


def dimension_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run publishing and report the row counts and ranges of the resulting observation tables."""
    inputs = Inputs(spark, data_dir)
    return union_dataset_reports(
        lambda dataset: quality.dimension_report(inputs.dimension(dataset))
    )


def top_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent measure, region and industry labels of each observation table."""
    inputs = Inputs(spark, data_dir)
    return union_dataset_reports(
        lambda dataset: quality.top_labels(inputs.dimension(dataset))
    )


def code_label_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each series code with its most common label and the number of rows with a different label."""
    inputs = Inputs(spark, data_dir)
    return union_dataset_reports(
        lambda dataset: quality.code_label_catalog(inputs.staged(dataset), dataset)
    )


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels with inconsistent casing or surrounding whitespace."""
    inputs = Inputs(spark, data_dir)
    return union_dataset_reports(
        lambda dataset: quality.find_label_variants(inputs.staged(dataset), dataset)
    )


def grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that FX conversion preserves one row per loan and that ``issue_month`` is always the first of the month."""
    inputs = Inputs(spark, data_dir)
    return quality.grain_report(inputs.loans(), inputs.loans_in_aud())


def fx_qa_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report FX rate coverage and control totals for the loans in AUD."""
    inputs = Inputs(spark, data_dir)
    return quality.fx_report(inputs.daily_rates(), inputs.loans_in_aud())


def match_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans with and without a matching FX rate."""
    return profiling.value_counts(
        Inputs(spark, data_dir).loans_in_aud(), "fx_match_status"
    )


def matched_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and issue month range for loans with a matching FX rate."""
    matched = (
        Inputs(spark, data_dir)
        .loans_in_aud()
        .filter(col("fx_match_status") == fx.RATE_FOUND)
    )
    return profiling.coverage(matched, "issue_month")


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amount, revenue and risk in USD for all loans, and in AUD for the converted loans."""
    columns = [
        f"{amount}_{currency}"
        for amount in fx.AMOUNT_NAMES
        for currency in ("usd", "aud")
    ]
    return profiling.control_totals(Inputs(spark, data_dir).loans_in_aud(), columns)


def sample_enriched_loans(
    spark: SparkSession, data_dir: str, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Sample twenty loans from the full portfolio and convert them to AUD for manual review."""
    inputs = Inputs(spark, data_dir)
    sampled_loans = sampling.sample_wide_table(
        inputs.loans(), "loan_key", SAMPLED_LOANS, seed
    )
    return fx.convert_loans(sampled_loans, inputs.monthly_rates())


def mart_qa_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each mart's row count and month range, and how often its key metrics are null."""
    inputs = Inputs(spark, data_dir)
    # Both marts are small and used twice, so checkpoint them to avoid rescanning their large inputs.
    portfolio, macro = map_concurrently(
        spark, checkpoint, [inputs.portfolio_mart(), inputs.macro_mart()]
    )
    return quality.mart_report(portfolio, macro, marts.executive_mart(portfolio, macro))


def _read_record_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return {name: inputs.table(name) for name in PERIOD_COLUMNS}


def _union_table_reports(
    tables: Mapping[str, DataFrame], report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_with_label(
        {name: report_fn(df) for name, df in tables.items()}, "table_name"
    )
