"""Apply incremental updates and corrections to warehouse tables. Missing tables are built from the inputs first."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendmart.concurrency import run_concurrently
from lendmart.jobs import layers, loading, merges
from lendmart.jobs.refresh import refresh
from lendmart.operators import fx, loans, marts, revisions, sheets, versions
from lendmart.operators.frames import drop_audit_columns
from lendmart.plans.builds import build_marts, ensure_loan_fact
from lendmart.plans.inputs import Inputs, read_delivered_values, stage_macro_datasets
from lendmart.sources.warehouse import Warehouse

LOAN_HISTORY = "fct_loan_history"


def refresh_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving rates, loan updates and delivered statistics, and return the refreshed executive mart."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = Inputs(spark, data_dir)
    if not warehouse.has(layers.EXECUTIVE_MART):
        build_marts(spark, data_dir, warehouse.root)
    files = inputs.statistics_files()
    staged = stage_macro_datasets(files)
    executive_mart, _ = run_concurrently(
        spark,
        lambda: refresh(
            warehouse,
            inputs.late_rates(),
            inputs.table("loan_updates"),
            inputs.daily_rates(),
            staged,
        ),
        lambda: loading.report_rejected(warehouse, files),
    )
    return drop_audit_columns(executive_mart)


def loan_fact_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving and corrected loans into the AUD fact table; ``change_type`` records each row's change."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = Inputs(spark, data_dir)
    ensure_loan_fact(warehouse, inputs)
    fact = merges.merge_loans(
        warehouse, inputs.table("loan_updates"), inputs.daily_rates()
    )
    return fact.selectExpr(*layers.FACT_COLUMNS, "change_type")


def fx_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill AUD amounts for months whose rates appear only in the report sheets, and return the affected loans."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = Inputs(spark, data_dir)
    ensure_loan_fact(warehouse, inputs)
    converted = merges.backfill_rates(warehouse, inputs.late_rates())
    return converted.selectExpr("loan_key", "issue_month", *fx.CONVERSION_COLUMNS)


def portfolio_incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute only the portfolio mart months affected by the update feed, and report the changes."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = Inputs(spark, data_dir)
    if not warehouse.has(layers.PORTFOLIO_MART):
        rates = merges.with_late_rates(warehouse, inputs.monthly_rates())
        layers.write_mart(
            warehouse,
            layers.PORTFOLIO_MART,
            marts.portfolio_mart(inputs.loans(), rates),
        )
    return merges.refresh_portfolio(
        warehouse, inputs.loans(), inputs.table("loan_updates"), inputs.daily_rates()
    )


def rate_table_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the report sheets into the daily rate table: insert new dates and update quotes from later reports."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = Inputs(spark, data_dir)
    if not warehouse.has(merges.RATE_TABLE):
        merges.write_rate_table(warehouse, inputs.daily_rates())
    return merges.merge_rates(warehouse, sheets.to_wide(inputs.sheet_cells()))


def observation_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered files into the stored observations, keeping one current value per series and period."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = Inputs(spark, data_dir)
    files = inputs.statistics_files()

    def ensure_current_observations() -> None:
        if not warehouse.has(merges.CURRENT_OBSERVATIONS):
            merges.write_current_observations(warehouse, inputs.loaded_values())

    run_concurrently(
        spark,
        ensure_current_observations,
        lambda: loading.report_rejected(warehouse, files),
    )
    current = merges.merge_observations(warehouse, read_delivered_values(files))
    return current.select(*revisions.OBSERVATION_KEYS, "obs_value", "file_id")


def observation_revisions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each observation's revision history across deliveries, to support point-in-time audits of the marts."""
    history = revisions.history(
        read_delivered_values(Inputs(spark, data_dir).statistics_files())
    )
    return Warehouse(spark, warehouse_dir).publish("fct_observation_history", history)


def loan_fact_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish every loan version in AUD with its validity interval (SCD Type 2), so past figures stay auditable."""
    inputs = Inputs(spark, data_dir)
    history = loans.build_history(
        inputs.loans(), inputs.table("loan_updates"), inputs.monthly_rates()
    )
    return Warehouse(spark, warehouse_dir).publish(LOAN_HISTORY, history)


def loan_fact_as_of(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return a snapshot of the loans at ``as_of`` (UTC) from the table written by ``loan_fact_history``."""
    return versions.filter_as_of(warehouse.read(LOAN_HISTORY), as_of)
