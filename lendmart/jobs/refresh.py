"""Incrementally refresh the warehouse with late-arriving rates, loan updates and statistics in one transaction."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from lendmart.concurrency import run_concurrently
from lendmart.datasets import BUSINESS_TURNOVER, LABOUR_FORCE, Dataset
from lendmart.functions.dates import month_from_parts
from lendmart.functions.sql import aliased_exprs
from lendmart.jobs import layers, merges
from lendmart.operators import marts, quality, revisions
from lendmart.operators.frames import (
    collect_distinct_values,
    isin_null_safe,
    drop_audit_columns,
)
from lendmart.operators.skew import with_group_aggregates
from lendmart.sources.storage import checkpoint
from lendmart.sources.warehouse import Warehouse


def refresh(
    warehouse: Warehouse,
    late_rates: DataFrame,
    updates: DataFrame,
    daily_rates: DataFrame,
    staged_by_dataset: Mapping[Dataset, DataFrame],
) -> DataFrame:
    """Merge rates, loans and statistics, recompute the affected mart months, and return the executive mart.

    Nothing is published unless the fact table and portfolio mart pass validation. Deliveries may be replayed or
    arrive out of order. Changes from earlier standalone merges are also propagated to the marts.
    """
    with warehouse.transaction() as txn:

        def refresh_lending() -> None:
            merges.backfill_rates(txn, late_rates)
            fact = merges.merge_loans(txn, updates, daily_rates)
            totals = _compute_monthly_totals(fact)
            _check_lending(fact, totals, _refresh_portfolio(txn, totals))

        statistics_tasks = (
            partial(merge_statistics, txn, *delivery)
            for delivery in staged_by_dataset.items()
        )
        _, *months_per_dataset = run_concurrently(
            txn.spark, refresh_lending, *statistics_tasks
        )
        macro_mart = _refresh_macro(
            txn, list({month for months in months_per_dataset for month in months})
        )
        executive_mart = marts.executive_mart(
            txn.read(layers.PORTFOLIO_MART), macro_mart
        )
        return layers.write_mart(txn, layers.EXECUTIVE_MART, executive_mart)


def merge_statistics(
    warehouse: Warehouse, dataset: Dataset, staged: DataFrame
) -> list[date | None]:
    """Upsert the records from each observation's latest delivery and return the changed months.

    Each observation's source delivery is tracked, even for withdrawn values, so older deliveries cannot restore stale data.
    """
    observation_key = struct(*dataset.series_codes, "time_period")
    sources_table = layers.sources_table(dataset)
    candidates = staged.withColumns(
        {"observation": observation_key, "applied": lit(False)}
    )
    if warehouse.has(sources_table):
        applied = warehouse.read(sources_table).withColumn("applied", lit(True))
        candidates = candidates.unionByName(applied, allowMissingColumns=True)
    with_row_ids = checkpoint(
        candidates.withColumn("number", monotonically_increasing_id())
    )
    precedence = struct(*revisions.DELIVERY_ORDER, "applied")
    ranked = with_group_aggregates(
        with_row_ids, ["observation"], "number", F.max(precedence).alias("winner")
    )
    latest_records = checkpoint(ranked.filter(precedence == col("winner")))

    pending_changes = latest_records.filter("NOT applied")
    changed_months = collect_distinct_values(
        pending_changes, month_from_parts("period_year", "period_month")
    )
    if changed_months:
        existing = warehouse.read(dataset.dim_table).withColumn(
            "observation", observation_key
        )
        unchanged = existing.join(
            pending_changes.select("observation").distinct(), "observation", "left_anti"
        ).drop("observation")
        warehouse.publish_all(
            {
                dataset.dim_table: unchanged.unionByName(
                    layers.build_audited_dimension(pending_changes, dataset)
                ),
                sources_table: latest_records.select(
                    "observation", *revisions.DELIVERY_ORDER
                ).distinct(),
            }
        )
    return changed_months


def _compute_monthly_totals(fact: DataFrame) -> DataFrame:
    """Compute monthly totals and rate ranges. Validation needs every month, so the mart refresh reuses the same scan."""
    rate_aggs = {
        "lowest_rate": "min(usd_to_aud)",
        "highest_rate": "max(usd_to_aud)",
        "rated_count": "count(usd_to_aud)",
    }
    return checkpoint(marts.portfolio_from_fact(fact, **rate_aggs))


def _refresh_portfolio(warehouse: Warehouse, totals: DataFrame) -> DataFrame:
    existing_mart = warehouse.read(layers.PORTFOLIO_MART)
    if not warehouse.has(merges.CHANGED_MONTHS):
        return existing_mart
    changed_months = collect_distinct_values(
        warehouse.read(merges.CHANGED_MONTHS), "issue_month"
    )
    warehouse.retire(merges.CHANGED_MONTHS)
    is_affected = isin_null_safe("issue_month", changed_months)
    unchanged = drop_audit_columns(existing_mart).filter(~is_affected.eqNullSafe(True))
    recomputed = totals.filter(is_affected).select(*marts.PORTFOLIO_COLUMNS)
    return layers.write_mart(
        warehouse, layers.PORTFOLIO_MART, unchanged.unionByName(recomputed)
    )


def _refresh_macro(
    warehouse: Warehouse, changed_months: list[date | None]
) -> DataFrame:
    existing_mart = warehouse.read(layers.MACRO_MART)
    if not changed_months:
        return existing_mart
    is_affected = isin_null_safe(
        month_from_parts("period_year", "period_month"), changed_months
    )
    turnover, labour = (
        warehouse.read(ds.dim_table).filter(is_affected)
        for ds in (BUSINESS_TURNOVER, LABOUR_FORCE)
    )
    unchanged = drop_audit_columns(existing_mart).filter(
        ~isin_null_safe("period_month", changed_months).eqNullSafe(True)
    )
    return layers.write_mart(
        warehouse,
        layers.MACRO_MART,
        unchanged.unionByName(marts.macro_mart(turnover, labour)),
    )


def _check_lending(fact: DataFrame, totals: DataFrame, portfolio: DataFrame) -> None:
    # Within a month, either all loans have a rate or none do. The same applies to each match status.
    count_cols = (
        "rated_count",
        "actual_rba_rate_used_count",
        "missing_exchange_rate_count",
    )
    single_rate_check = " AND ".join(
        [
            "lowest_rate <=> highest_rate",
            *(f"{column} IN (0, loan_count)" for column in count_cols),
        ]
    )
    rate_stats = totals.select(
        "issue_month", "lowest_rate", "highest_rate", "loan_count", *count_cols
    )
    combined = drop_audit_columns(portfolio).unionByName(
        totals.select(*marts.PORTFOLIO_COLUMNS)
    )
    reconciliation = combined.groupBy(*marts.PORTFOLIO_COLUMNS).agg(
        *aliased_exprs(mart_matches_fact="count(*) = 2")
    )
    run_concurrently(
        fact.sparkSession,
        lambda: layers.require_one_row_per_loan(fact),
        lambda: quality.require(rate_stats, single_rate_check),
        lambda: quality.require(reconciliation, "mart_matches_fact"),
    )
