"""Validate the loan book, and apply the feed of late and corrected loans to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, trim

from lendmart.functions.sql import aliased_exprs
from lendmart.functions.text import ascii_upper
from lendmart.operators.fx import (
    CONVERSION_COLUMNS,
    RATE_FOUND,
    RATE_MISSING,
    convert_loans,
)
from lendmart.operators.versions import number_versions
from lendmart.schemas import LOAN_COLUMNS

# Change type of a stored row, relative to the initial load.
INSERTED = "inserted"
UPDATED = "updated"
UNTOUCHED = "untouched"

# Ordering columns that determine a loan's latest update.
UPDATE_ORDER = ["changed_at", "update_id"]

# Conditions that flag invalid rows, which would distort a mart. A null default_flag is valid: the loan is unresolved.
VALIDATION_RULES = {
    "blank_id": "coalesce(trim(loan_id), '') = ''",
    "missing_month": "issue_month IS NULL",
    "mid_month": "day(issue_month) <> 1",
    "bad_amount": "coalesce(loan_amount_usd, 0) <= 0",
    "bad_flag": "default_flag NOT IN (0, 1)",
    "flag_conflict": "(default_flag = 1 AND NOT is_defaulted) OR (default_flag = 0 AND is_defaulted)",
}

_NON_KEY_COLUMNS = [column for column in LOAN_COLUMNS if column != "loan_key"]


def split_by_validity(loans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid loans unchanged, and the quarantined loans with their failed rules in ``reasons``."""
    is_invalid = " OR ".join(f"({rule})" for rule in VALIDATION_RULES.values())
    reasons = ", ".join(
        f"if({rule}, '{name}', NULL)" for name, rule in VALIDATION_RULES.items()
    )
    quarantined = loans.filter(is_invalid).withColumn(
        "reasons", expr(f"concat_ws(',', {reasons})")
    )
    return loans.filter(f"({is_invalid}) IS NOT TRUE"), quarantined


def find_duplicate_ids(loans: DataFrame) -> DataFrame:
    """Return one row per duplicated ``loan_id``, ignoring case and padding, with the amount the duplicates add.

    Duplicates are ``conflicting`` if the min and max of their attributes differ. This avoids collecting them into
    a list, so it scales to any number of duplicates per ID.
    """
    attributes = f"struct({', '.join(column for column in _NON_KEY_COLUMNS if column != 'loan_id')})"
    normalized = loans.filter("trim(loan_id) <> ''").withColumn(
        "normalized_id", ascii_upper(trim("loan_id"))
    )
    groups = normalized.groupBy("normalized_id").agg(
        *aliased_exprs(
            copies="count(*)",
            first_loan_key="min(loan_key)",
            first_amount="min_by(loan_amount_usd, loan_key)",
            amounts="count(loan_amount_usd)",
            total="sum(loan_amount_usd)",
            conflicting=f"min({attributes}) <> max({attributes})",
        )
    )
    surplus = "CASE WHEN first_amount IS NULL THEN total WHEN amounts > 1 THEN total - first_amount END"
    return groups.filter("copies > 1").selectExpr(
        "normalized_id",
        "copies",
        "first_loan_key",
        f"CAST({surplus} AS decimal(28,2)) AS surplus_amount_usd",
        "conflicting",
    )


def get_latest_updates(updates: DataFrame, **aggregates: str) -> DataFrame:
    """Return each loan's latest update, unaffected by redeliveries, with any SQL ``aggregates`` over all its updates."""
    attributes = [column for column in _NON_KEY_COLUMNS if column in updates.columns]
    fields = ", ".join([*UPDATE_ORDER, *attributes])
    latest = updates.groupBy("loan_key").agg(
        *aliased_exprs(latest=f"max(struct({fields}))", **aggregates)
    )
    return latest.selectExpr(
        "loan_key",
        *(f"latest.{column}" for column in (*attributes, *UPDATE_ORDER)),
        *aggregates,
    )


def build_history(
    loans: DataFrame, updates: DataFrame, monthly_rates: DataFrame
) -> DataFrame:
    """Build the FX-converted SCD Type 2 history: a ``version`` for the original loan and each update that changes it."""
    row_image = f"struct({', '.join(_NON_KEY_COLUMNS)}) AS image"
    changes = updates.selectExpr(
        "loan_key", row_image, "update_id", "changed_at AS valid_from"
    )
    records = changes.unionByName(
        loans.selectExpr("loan_key", row_image), allowMissingColumns=True
    )
    versions = number_versions(records, ["loan_key"], "update_id", "image").select(
        "*", "image.*"
    )
    return convert_loans(versions, monthly_rates).select(
        "loan_key",
        "version",
        *_NON_KEY_COLUMNS,
        *CONVERSION_COLUMNS,
        "update_id",
        "valid_from",
        "valid_to",
    )


def outcome_migration(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize the outcome transitions of updated loans by issue year. New loans have the prior outcome ``absent``."""
    outcome = (
        "CASE default_flag WHEN 1 THEN 'bad' WHEN 0 THEN 'good' ELSE 'unresolved' END"
    )
    before = loans.selectExpr(
        "loan_key", f"{outcome} AS booked", "loan_amount_usd AS booked_amount"
    )
    latest = get_latest_updates(
        updates.select(
            "loan_key", *UPDATE_ORDER, "issue_month", "loan_amount_usd", "default_flag"
        )
    )
    group_keys = aliased_exprs(
        issue_year="year(issue_month)",
        outcome_before="coalesce(booked, 'absent')",
        outcome_after=outcome,
    )
    totals = aliased_exprs(
        loan_count="count(*)",
        amount_before_usd="sum(booked_amount)",
        amount_after_usd="sum(loan_amount_usd)",
    )
    return latest.join(before, "loan_key", "left").groupBy(*group_keys).agg(*totals)


def with_lineage(loans: DataFrame) -> DataFrame:
    """Add the lineage columns that track each loan's last update in the fact table, initialized to no update."""
    return loans.selectExpr(
        "*",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "bigint(NULL) AS update_id",
        f"'{UNTOUCHED}' AS change_type",
    )


def get_pending_changes(fact: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest updates that are newer than the stored rows, with ``change_type`` and ``previous_month``."""
    sort_key = f"struct({', '.join(UPDATE_ORDER)})"
    stored = fact.selectExpr(
        "loan_key",
        "true AS is_stored",
        "issue_month AS previous_month",
        f"{sort_key} AS applied",
        "change_type",
    )
    pending = (
        get_latest_updates(updates)
        .join(stored, "loan_key", "left")
        .filter(f"applied IS NULL OR {sort_key} > applied")
    )
    return pending.withColumn(
        "change_type",
        expr(f"if(change_type <> '{INSERTED}', '{UPDATED}', '{INSERTED}')"),
    )


def replace_loans(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` by ``loan_key``. Matched rows are overwritten in full, including with nulls."""
    return loans.join(changes, "loan_key", "left_anti").unionByName(
        changes.selectExpr(*loans.columns)
    )


def backfill_late_rates(fact: DataFrame, late_rates: DataFrame) -> DataFrame:
    """Convert loans whose missing rate has arrived and refresh their ``fx_enriched_at``. Other rows are unchanged."""
    is_rate_missing = col("fx_match_status") == RATE_MISSING
    retried = convert_loans(
        fact.filter(is_rate_missing).drop(*CONVERSION_COLUMNS), late_rates
    )
    enriched_at = expr(
        f"if(fx_match_status = '{RATE_FOUND}', current_timestamp(), fx_enriched_at)"
    )
    return fact.filter(~is_rate_missing).unionByName(
        retried.withColumn("fx_enriched_at", enriched_at)
    )
