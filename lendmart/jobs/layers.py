"""Build each warehouse layer from its upstream layer.

A ``write_*`` function overwrites a layer's tables. The matching ``build_*`` function also writes the layer's reports,
computed from the persisted tables to reflect what was actually written. A failed build leaves the old tables in place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, lit, year

from lendmart.concurrency import map_concurrently, run_concurrently
from lendmart.datasets import BUSINESS_TURNOVER, DATASETS, LABOUR_FORCE, Dataset
from lendmart.functions.sql import aliased_exprs
from lendmart.jobs.loading import DELIVERED_FILES
from lendmart.operators import fx, marts, observations, profiling, quality, sampling
from lendmart.operators.frames import (
    union_with_label,
    union_all,
    with_audit_timestamp,
    drop_audit_columns,
)
from lendmart.operators.loans import split_by_validity, with_lineage
from lendmart.schemas import LOAN_COLUMNS
from lendmart.sources.warehouse import Warehouse

STAGED_RATES = "stg_fx_rates"
VALID_LOANS = "stg_valid_loans"
QUARANTINED_LOANS = "stg_quarantined_loans"
LATE_RATES = "stg_late_monthly_rates"
STAGED_FILES = "rpt_received_files"
RECEIPT_COLUMNS = ("digest", "file_id", "dataset", "file_name", "status")
LOAN_FACT = "fct_loans_aud"
PORTFOLIO_MART = "mart_portfolio"
MACRO_MART = "mart_macro"
EXECUTIVE_MART = "mart_executive"

# The fact table is partitioned by year, so that merges rewrite only the affected partitions.
FACT_PARTITION = "issue_year"
UNDATED_YEAR = 0
FACT_COLUMNS = [*LOAN_COLUMNS, *fx.CONVERSION_COLUMNS]

SAMPLED_PERIODS = 8
SAMPLED_LOANS = 20
PREVIEWED_MONTHS = 20


def fact_partition(month: Column | str) -> Column:
    return coalesce(year(month), lit(UNDATED_YEAR))


def sources_table(dataset: Dataset) -> str:
    """Return the name of the lineage table that maps observations merged after the build to their source deliveries."""
    return f"stg_{dataset.name}_sources"


def inspect_raw(warehouse: Warehouse, raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Publish pre-staging reports on raw tables: a summary, frequency code counts, and period and value samples."""

    def union_reports(report_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return union_with_label(
            {name: report_fn(df) for name, df in raw_tables.items()}, "table_name"
        )

    reports = {
        "rpt_raw_tables": union_reports(quality.raw_report),
        "rpt_raw_periods": union_reports(
            lambda df: sampling.sample_distinct(df, "time_period", SAMPLED_PERIODS)
        ),
        "rpt_raw_values": union_reports(quality.coercion_preview),
    }
    published, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish_all(reports),
        lambda: warehouse.publish(
            "rpt_raw_frequencies", quality.frequency_counts(raw_tables)
        ),
    )
    return published["rpt_raw_tables"]


def profile_tables(warehouse: Warehouse, tables: Iterable[str]) -> DataFrame:
    """Return column profiles for the given tables, with each table's row and duplicate counts. Nothing is written."""

    def profile_table(table: str) -> tuple[str, DataFrame]:
        df = drop_audit_columns(warehouse.read(table))
        counts = profiling.duplicate_counts(df).first()
        count_cols = aliased_exprs(
            row_count=f"{counts.total_rows}L",
            duplicate_rows=f"{counts.duplicate_rows}L",
        )
        return table, profiling.profile_columns(df).select("*", *count_cols)

    return union_with_label(
        dict(map_concurrently(warehouse.spark, profile_table, tables)), "table_name"
    )


def write_staging(
    warehouse: Warehouse, raw_tables: Mapping[Dataset, DataFrame]
) -> None:
    """Overwrite the staging tables and record the staged files, so that streaming jobs do not ingest them again."""
    tables = {
        ds.staged_table: with_audit_timestamp(
            observations.stage_observations(df, ds), "staged_at"
        )
        for ds, df in raw_tables.items()
    }
    is_restaged = col("dataset").isin([dataset.name for dataset in raw_tables])
    log_filters = {DELIVERED_FILES: is_restaged, STAGED_FILES: ~is_restaged}
    file_logs = [
        warehouse.read(table).filter(condition)
        for table, condition in log_filters.items()
        if warehouse.has(table)
    ]
    if raw_tables and file_logs:
        tables[STAGED_FILES] = (
            union_all(file_logs).select(*RECEIPT_COLUMNS).dropDuplicates(["digest"])
        )
    warehouse.publish_all(tables)


def build_staging(
    warehouse: Warehouse, raw_tables: Mapping[Dataset, DataFrame]
) -> DataFrame:
    """Stage the raw tables and return their quality report."""
    write_staging(warehouse, raw_tables)
    reports = {
        dataset.name: quality.staging_report(warehouse.read(dataset.staged_table))
        for dataset in raw_tables
    }
    return warehouse.publish("rpt_staging", union_with_label(reports, "dataset"))


def build_audited_dimension(staged_df: DataFrame, dataset: Dataset) -> DataFrame:
    return with_audit_timestamp(
        observations.to_dimension(staged_df, dataset), "dwh_loaded_at"
    )


def write_dimensions(
    warehouse: Warehouse, staged_tables: Mapping[Dataset, DataFrame]
) -> None:
    with warehouse.transaction() as txn:
        txn.publish_all(
            {
                dataset.dim_table: build_audited_dimension(df, dataset)
                for dataset, df in staged_tables.items()
            }
        )
        txn.retire(*map(sources_table, staged_tables))


def build_dimensions(warehouse: Warehouse) -> DataFrame:
    """Publish the dimension tables from the persisted staging tables and return their quality report."""
    write_dimensions(
        warehouse,
        {dataset: warehouse.read(dataset.staged_table) for dataset in DATASETS},
    )
    dims = {dataset.name: warehouse.read(dataset.dim_table) for dataset in DATASETS}
    reports = {
        "rpt_dimensions": union_with_label(
            {name: quality.dimension_report(df) for name, df in dims.items()}, "dataset"
        ),
        "rpt_dimension_labels": union_with_label(
            {name: quality.top_labels(df) for name, df in dims.items()}, "dataset"
        ),
    }
    return warehouse.publish_all(reports)["rpt_dimensions"]


def reconcile_row_counts(
    warehouse: Warehouse, raw_tables: Mapping[Dataset, DataFrame]
) -> DataFrame:
    """Report whether each dataset's row counts match across the raw, staging and dimension tables."""
    reports = {}
    for dataset, raw_df in raw_tables.items():
        staged_df = warehouse.read(dataset.staged_table)
        dim_df = warehouse.read(dataset.dim_table)
        reports[dataset.name] = quality.reconcile_layers(raw_df, staged_df, dim_df)
    return warehouse.publish("rpt_reconciliation", union_with_label(reports, "dataset"))


def quarantine_loans(warehouse: Warehouse, loans: DataFrame) -> DataFrame:
    """Write valid and invalid loans separately and return the invalid ones. Fails if row counts do not reconcile."""
    valid_df, invalid_df = split_by_validity(loans)
    published = warehouse.publish_all(
        {VALID_LOANS: valid_df, QUARANTINED_LOANS: invalid_df}
    )
    counts = profiling.row_counts(
        loans=loans,
        valid=published[VALID_LOANS],
        quarantined=published[QUARANTINED_LOANS],
    )
    quality.require(counts, "loans = valid + quarantined")
    return published[QUARANTINED_LOANS]


def write_loan_fact(
    warehouse: Warehouse, loans: DataFrame, daily_rates: DataFrame
) -> DataFrame:
    """Overwrite the loan fact table using only the given rates, and retire the now-stale late-arriving rates."""
    converted_df = with_audit_timestamp(
        fx.convert_loans(loans, fx.monthly_rates(daily_rates)), "fx_enriched_at"
    )
    fact_df = with_lineage(converted_df).withColumn(
        FACT_PARTITION, fact_partition("issue_month")
    )
    with warehouse.transaction() as txn:
        txn.retire(LATE_RATES)
        return txn.publish(LOAN_FACT, fact_df, FACT_PARTITION)


def build_loan_fact(
    warehouse: Warehouse,
    loans: DataFrame,
    daily_rates: DataFrame,
    unique_keys: bool = False,
) -> DataFrame:
    """Stage the rates, publish the loans in AUD and return them. Fails if conversion changes the row count.

    With ``unique_keys``, it also fails on duplicate loan keys. Reports are published only if validation passes.
    """
    # Count the loans during the write, since recomputing them may be expensive. Retried tasks are counted only once.
    input_metrics = Observation()
    observed_df = loans.observe(input_metrics, *aliased_exprs(row_count="count(*)"))
    with warehouse.transaction() as txn:
        staged_rates = txn.publish(
            STAGED_RATES, with_audit_timestamp(fx.stage_rates(daily_rates), "staged_at")
        )
        fact_df = write_loan_fact(txn, observed_df, staged_rates).selectExpr(
            *FACT_COLUMNS
        )
        counts = profiling.row_counts(rows_after=fact_df).select(
            *aliased_exprs(rows_before=f"{input_metrics.get['row_count']}L"), "*"
        )
        grain_report = txn.publish(
            "rpt_loan_grain",
            counts.selectExpr("*", "rows_before = rows_after AS grain_kept"),
        )
        quality.require(grain_report, "grain_kept")
        if unique_keys:
            require_one_row_per_loan(fact_df)
        reports = {
            "rpt_fx_coverage": quality.fx_report(staged_rates, fact_df),
            "rpt_loan_sample": sampling.sample_wide_table(
                fact_df, "loan_key", SAMPLED_LOANS
            ),
        }
        txn.publish_all(reports)
    return fact_df


def require_one_row_per_loan(fact_df: DataFrame) -> None:
    quality.require(
        fact_df.agg(
            *aliased_exprs(row_count="count(*)", loans="count(DISTINCT loan_key)")
        ),
        "row_count = loans",
    )


def write_mart(warehouse: Warehouse, table: str, mart_df: DataFrame) -> DataFrame:
    return warehouse.publish(table, with_audit_timestamp(mart_df, "mart_loaded_at"))


def build_marts(warehouse: Warehouse) -> DataFrame:
    """Publish the three marts from the fact and dimension tables in one transaction, and return the executive mart."""
    turnover = warehouse.read(BUSINESS_TURNOVER.dim_table)
    labour = warehouse.read(LABOUR_FORCE.dim_table)
    base_marts = {
        PORTFOLIO_MART: marts.portfolio_from_fact(warehouse.read(LOAN_FACT)),
        MACRO_MART: marts.macro_mart(turnover, labour),
    }
    with warehouse.transaction() as txn:
        portfolio, macro = map_concurrently(
            txn.spark, lambda item: write_mart(txn, *item), base_marts.items()
        )
        executive = write_mart(
            txn, EXECUTIVE_MART, marts.executive_mart(portfolio, macro)
        )
        txn.publish_all(
            {
                "rpt_marts": quality.mart_report(portfolio, macro, executive),
                "rpt_executive_preview": sampling.first_rows(
                    executive, ["issue_month"], PREVIEWED_MONTHS
                ),
            }
        )
    return executive


def build_table_inventory(warehouse: Warehouse) -> DataFrame:
    """Publish the row count and period range of every table from the raw layer to the marts."""
    period_cols = {
        **{
            table: "time_period"
            for ds in DATASETS
            for table in (ds.raw_table, ds.staged_table, ds.dim_table)
        },
        STAGED_RATES: "rate_date",
        LOAN_FACT: "issue_month",
        PORTFOLIO_MART: "issue_month",
        MACRO_MART: "period_month",
        EXECUTIVE_MART: "issue_month",
    }
    reports = {
        table: profiling.coverage(warehouse.read(table), column)
        for table, column in period_cols.items()
    }
    return warehouse.publish("rpt_inventory", union_with_label(reports, "table_name"))
