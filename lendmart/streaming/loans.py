"""Streaming jobs for new loans and loan changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendmart.functions.dates import month_floor
from lendmart.functions.sql import aliased_exprs
from lendmart.jobs.layers import PORTFOLIO_MART, write_mart
from lendmart.jobs.merges import with_late_rates
from lendmart.operators import fx, marts
from lendmart.operators.frames import union_all, drop_audit_columns
from lendmart.operators.loans import get_latest_updates
from lendmart.plans.inputs import Inputs
from lendmart.schemas import LOAN_COLUMNS
from lendmart.sources.warehouse import Warehouse
from lendmart.streaming.runner import (
    StreamJob,
    update_running_counts,
    append_new_records,
    get_new_records,
)

# Each batch appends one summary row per changed loan. ``current_loans`` reduces these to one row per loan.
LOAN_STATE_TABLE = "fct_loan_state"


def create_portfolio_job(
    warehouse: Warehouse, loans: DataFrame, daily_rates: DataFrame
) -> StreamJob:
    """Create a job that maintains the portfolio mart. State is one row of totals per issue month and never expires."""

    def apply_batch(txn: Warehouse, totals_df: DataFrame, _: int) -> None:
        rates_df = with_late_rates(txn, fx.monthly_rates(daily_rates))
        write_mart(
            txn, PORTFOLIO_MART, marts.portfolio_from_totals(totals_df, rates_df)
        )

    running_totals_df = marts.portfolio_totals(loans)
    return StreamJob(
        warehouse,
        PORTFOLIO_MART,
        running_totals_df,
        apply_batch,
        "complete",
        state_partitions=4,
    )


def create_conversion_job(
    warehouse: Warehouse, updates: DataFrame, daily_rates: DataFrame
) -> StreamJob:
    """Create a job that appends deduplicated loan changes, converted at the FX rate for each loan's issue month."""
    table = "fct_loan_changes_aud"
    passthrough_cols = [
        "update_id",
        "changed_at",
        "loan_key",
        "issue_month",
        "loan_amount_usd",
    ]

    def apply_batch(txn: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        amounts_df = batch_df.select(
            *passthrough_cols, "estimated_revenue_usd", "estimated_risk_amount_usd"
        )
        new_changes_df = get_new_records(txn, table, amounts_df, "update_id")
        converted_df = fx.convert_loans(
            new_changes_df, with_late_rates(txn, fx.monthly_rates(daily_rates))
        )
        txn.append_batch(
            table,
            converted_df.selectExpr(*passthrough_cols, *fx.CONVERSION_COLUMNS),
            batch_id,
        )

    return StreamJob(warehouse, table, updates, apply_batch)


def current_loans(states: DataFrame) -> DataFrame:
    """Reduce any subset of ``LOAN_STATE_TABLE`` to one row per loan, preserving the schema."""
    return get_latest_updates(
        states,
        update_count="sum(update_count)",
        first_default_at="min(first_default_at)",
    )


def create_loan_state_job(warehouse: Warehouse, updates: DataFrame) -> StreamJob:
    """Create a job that tracks each loan's latest state, update count and first reported default time.

    Each batch writes only the changed loans. Periodic compaction merges the rows for each loan.
    """

    def apply_batch(txn: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        new_changes_df = append_new_records(
            txn, "stg_loan_changes", batch_df, "update_id", batch_id
        )
        states = new_changes_df.selectExpr(
            "*",
            "1L AS update_count",
            "if(default_flag = 1, changed_at, NULL) AS first_default_at",
        )
        txn.append_batch(
            LOAN_STATE_TABLE, current_loans(states), batch_id, merge=current_loans
        )

    return StreamJob(warehouse, LOAN_STATE_TABLE, updates, apply_batch)


def create_feed_monitor_job(
    warehouse: Warehouse, updates: DataFrame, daily_rates: DataFrame
) -> StreamJob:
    """Create a job that counts received rows and distinct changes, defaults and missing rates by day and source."""
    table = "rpt_feed_monitor"
    group_keys = ["change_date", "source_system"]
    rate_months_df = daily_rates.select(
        month_floor("rate_date").alias("rate_month")
    ).distinct()

    def apply_batch(txn: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        received_df = fx.attach_rates(batch_df, rate_months_df).selectExpr(
            "update_id",
            "date(changed_at) AS change_date",
            "source_system",
            "default_flag",
            "fx_match_status",
        )
        new_changes_df = append_new_records(
            txn, "stg_monitored_changes", received_df, "update_id", batch_id
        )
        count_exprs = aliased_exprs(
            updates="1",
            bad_updates="int(default_flag = 1)",
            missing_rate_updates=f"int(fx_match_status = '{fx.RATE_MISSING}')",
        )
        counts_df = union_all(
            [
                received_df.selectExpr(*group_keys, "1 AS received"),
                new_changes_df.select(*group_keys, *count_exprs),
            ]
        )
        update_running_counts(txn, table, counts_df, group_keys)

    return StreamJob(warehouse, table, updates, apply_batch)


def stream_portfolio_monthly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add new loans to the stored portfolio mart and return the mart."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = Inputs(spark, data_dir)
    return drop_audit_columns(
        create_portfolio_job(
            warehouse, inputs.table_stream("loans"), inputs.daily_rates()
        ).catch_up()
    )


def stream_fx_enrich(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Convert new loan changes to AUD and return all converted changes."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = Inputs(spark, data_dir)
    return create_conversion_job(
        warehouse, inputs.table_stream("loan_updates"), inputs.daily_rates()
    ).catch_up()


def stream_loan_state(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply new changes, which may arrive out of order, and return each loan's latest state."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = Inputs(spark, data_dir)
    state_df = current_loans(
        create_loan_state_job(warehouse, inputs.table_stream("loan_updates")).catch_up()
    )
    return state_df.selectExpr(
        *LOAN_COLUMNS, "update_id", "changed_at", "update_count", "first_default_at"
    )


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count new changes and return the feed's totals by day and source."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = Inputs(spark, data_dir)
    return create_feed_monitor_job(
        warehouse, inputs.table_stream("loan_updates"), inputs.daily_rates()
    ).catch_up()
