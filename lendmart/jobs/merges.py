"""Incrementally merge changes into warehouse tables.

Every merge is idempotent and safe to retry after an interruption. Large tables are partitioned by year. Affected
partitions are written once and validated before they replace the existing ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from lendmart.jobs.layers import (
    FACT_PARTITION,
    LATE_RATES,
    LOAN_FACT,
    PORTFOLIO_MART,
    fact_partition,
    write_mart,
)
from lendmart.operators import fx, loans, marts, profiling, quality, quotes, revisions
from lendmart.operators.frames import (
    collect_distinct_values,
    isin_null_safe,
    join_null_safe,
    with_audit_timestamp,
    drop_audit_columns,
)
from lendmart.schemas import LOAN_COLUMNS
from lendmart.sources.storage import checkpoint
from lendmart.sources.warehouse import Warehouse

RATE_TABLE = "fct_daily_rates"
# Tracks the issue months that merges have modified in the fact table since the last mart refresh.
CHANGED_MONTHS = "stg_changed_months"
CURRENT_OBSERVATIONS = "fct_current_observations"
OBSERVATION_PARTITION = "period_year"
MAX_BROADCAST_UPDATES = 1_000_000


def with_late_rates(warehouse: Warehouse, monthly_rates: DataFrame) -> DataFrame:
    """Add stored late-arriving rates. They take precedence so that a month is never converted at two different rates."""
    if not warehouse.has(LATE_RATES):
        return monthly_rates
    late_rates = warehouse.read(LATE_RATES)
    return late_rates.unionByName(
        monthly_rates.join(late_rates, "rate_month", "left_anti")
    )


def merge_loans(
    warehouse: Warehouse, updates: DataFrame, daily_rates: DataFrame
) -> DataFrame:
    """Upsert late-arriving and corrected loans into the AUD fact table and return it. Stale updates are ignored."""
    changes = checkpoint(
        loans.get_pending_changes(
            _candidates(warehouse.read(LOAN_FACT), updates), updates
        )
    )
    rates = with_late_rates(warehouse, fx.monthly_rates(daily_rates))
    converted = with_audit_timestamp(fx.convert_loans(changes, rates), "fx_enriched_at")
    converted = converted.withColumn(FACT_PARTITION, fact_partition("issue_month"))
    affected_months = changes.select("issue_month").union(
        changes.filter("is_stored").select("previous_month")
    )
    inserts = changes.filter("is_stored IS NULL")
    return _rewrite_fact(
        warehouse,
        affected_months,
        lambda existing: loans.replace_loans(existing, converted),
        inserts,
    )


def _candidates(fact: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the loans to compare with ``updates``. For small feeds, a broadcast semi-join avoids shuffling the rest."""
    if updates.count() > MAX_BROADCAST_UPDATES:
        return fact
    return fact.join(broadcast(updates.select("loan_key")), "loan_key", "left_semi")


def backfill_rates(warehouse: Warehouse, late_rates: DataFrame) -> DataFrame:
    """Store late-arriving monthly rates, backfill loans with missing rates, and return all loans in those months."""
    with warehouse.transaction() as txn:
        rates = txn.publish(LATE_RATES, with_late_rates(txn, late_rates))

        def filter_to_late_months(fact: DataFrame) -> DataFrame:
            return fact.join(
                broadcast(rates), expr("issue_month = rate_month"), "left_semi"
            )

        years = collect_distinct_values(rates, F.year("rate_month"))
        unconverted = filter_to_late_months(txn.read(LOAN_FACT, years)).filter(
            col("fx_match_status") == fx.RATE_MISSING
        )
        affected_months = unconverted.select("issue_month")
        _rewrite_fact(
            txn,
            affected_months,
            lambda existing: loans.backfill_late_rates(existing, rates),
            added=unconverted.limit(0),
        )
        return filter_to_late_months(txn.read(LOAN_FACT, years))


def _rewrite_fact(
    warehouse: Warehouse,
    months: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    added: DataFrame,
) -> DataFrame:
    """Apply ``transform`` to the year partitions of ``months``. The row count must grow by exactly that of ``added``."""
    months = checkpoint(months.distinct())
    years = collect_distinct_values(months, fact_partition("issue_month"))
    if not years:
        return warehouse.read(LOAN_FACT)
    with warehouse.transaction() as txn:
        existing = txn.read(LOAN_FACT, years)
        fact = txn.replace_partitions(LOAN_FACT, transform(existing), years)
        counts = profiling.row_counts(
            stored=existing, added=added, rewritten=txn.read(LOAN_FACT, years)
        )
        quality.require(counts, "stored + added = rewritten")
        if txn.has(CHANGED_MONTHS):
            months = months.union(txn.read(CHANGED_MONTHS)).distinct()
        txn.publish(CHANGED_MONTHS, months)
    return fact


def refresh_portfolio(
    warehouse: Warehouse,
    loan_book: DataFrame,
    updates: DataFrame,
    daily_rates: DataFrame,
) -> DataFrame:
    """Recompute the portfolio mart months affected by applying the cumulative ``updates`` feed to ``loan_book``.

    Returns the updated mart with a ``refreshed`` flag and each month's previous loan count and amount.
    """
    existing_mart = drop_audit_columns(warehouse.read(PORTFOLIO_MART))
    latest_updates = checkpoint(
        loans.get_latest_updates(updates).selectExpr(*LOAN_COLUMNS)
    )
    replaced = loan_book.join(latest_updates, "loan_key", "left_semi")
    is_affected = isin_null_safe(
        "issue_month",
        collect_distinct_values(replaced.unionByName(latest_updates), "issue_month"),
    )

    merged = loans.replace_loans(loan_book.filter(is_affected), latest_updates)
    recomputed = marts.portfolio_mart(
        merged, with_late_rates(warehouse, fx.monthly_rates(daily_rates))
    )
    unchanged = existing_mart.filter(~coalesce(is_affected, lit(False)))
    updated_mart = unchanged.withColumn("refreshed", lit(False)).unionByName(
        recomputed.withColumn("refreshed", lit(True))
    )
    previous_totals = existing_mart.selectExpr(
        "issue_month",
        "loan_count AS previous_loan_count",
        "total_loan_amount_usd AS previous_loan_amount_usd",
    )
    with warehouse.transaction() as txn:
        restated = txn.publish(
            "rpt_portfolio_restatement",
            join_null_safe(updated_mart, previous_totals, ["issue_month"], "left"),
        )
        write_mart(txn, PORTFOLIO_MART, restated.selectExpr(*marts.PORTFOLIO_COLUMNS))
    return restated


def write_rate_table(warehouse: Warehouse, daily_rates: DataFrame) -> DataFrame:
    return warehouse.publish(RATE_TABLE, quotes.deduplicate_daily_rates(daily_rates))


def merge_rates(warehouse: Warehouse, wide_sheets: DataFrame) -> DataFrame:
    """Upsert the daily quotes from ``wide_sheets`` into the rate table and return it."""
    return warehouse.publish(
        RATE_TABLE, quotes.upsert_rates(warehouse.read(RATE_TABLE), wide_sheets)
    )


def write_current_observations(
    warehouse: Warehouse, observations: DataFrame
) -> DataFrame:
    return warehouse.publish(
        CURRENT_OBSERVATIONS, _current_by_year(observations), OBSERVATION_PARTITION
    )


def merge_observations(warehouse: Warehouse, observations: DataFrame) -> DataFrame:
    """Merge incoming values into the current observations table and return it."""
    parsed = checkpoint(
        observations
    )  # Rows are counted before aggregation, and parsing the files twice is slow.
    incoming = checkpoint(_current_by_year(parsed))
    years = collect_distinct_values(incoming, OBSERVATION_PARTITION)
    merged = _current_by_year(
        warehouse.read(CURRENT_OBSERVATIONS, years).unionByName(incoming)
    )
    return warehouse.replace_partitions(CURRENT_OBSERVATIONS, merged, years)


def _current_by_year(observations: DataFrame) -> DataFrame:
    year = expr("coalesce(abs(try_cast(left(time_period, 4) AS int)), 0)")
    return revisions.get_current_values(observations).withColumn(
        OBSERVATION_PARTITION, year
    )
