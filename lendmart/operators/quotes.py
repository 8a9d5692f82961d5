"""Deduplicate daily quotes from overlapping reports, upsert them into the rate table, and reconcile the two."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from lendmart.functions.dates import month_floor
from lendmart.functions.sql import literal, aliased_exprs, string_array_literal
from lendmart.operators.fx import monthly_rates
from lendmart.operators.loans import INSERTED, UNTOUCHED, UPDATED
from lendmart.operators.skew import join_lookup
from lendmart.schemas import RATE_COLUMNS

# Ordering columns that determine the latest quote for a day.
SHEET_ORDER = ("sheet_id", "row_idx")
WORKBOOK_ORDER = ("delivered_at", "workbook_id", "row_idx")

_QUOTE_KEYS = ["rate_date", "place"]


def with_delivery_metadata(sheet_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Rename ``sheet_id`` to ``workbook_id`` in cleaned workbook rows and join each file's ``delivered_at``."""
    deliveries = workbooks.select("workbook_id", "delivered_at")
    return sheet_rows.withColumnRenamed("sheet_id", "workbook_id").join(
        deliveries, "workbook_id"
    )


def latest_by_date(
    wide_quotes: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each column's latest non-null value per ``rate_date``, so a null never overwrites a quote."""
    sort_key = f"struct({', '.join(order_by)})"
    latest = {
        column: f"max_by({column}, if({column} IS NULL, NULL, {sort_key}))"
        for column in columns
    }
    return wide_quotes.groupBy("rate_date").agg(*aliased_exprs(**latest))


def usd_rates(wide_quotes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest positive ``aud_to_usd`` for each day."""
    return latest_by_date(
        wide_quotes.filter("aud_to_usd > 0"), ["aud_to_usd"], order_by
    )


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest non-null ``value`` per day and series. The result can be merged with more quotes in any order."""
    precedence = ", ".join([*WORKBOOK_ORDER, "value"])
    grouped = quotes.filter("value IS NOT NULL").groupBy("rate_date", "series")
    return grouped.agg(*aliased_exprs(latest=f"max(struct({precedence}))")).select(
        "rate_date", "series", "latest.*"
    )


def late_monthly_rates(wide_quotes: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Compute monthly rates from reported quotes, only for months with no rows in the daily rate table."""
    stored_months = daily_rates.select(
        month_floor("rate_date").alias("rate_month")
    ).distinct()
    return monthly_rates(usd_rates(wide_quotes, SHEET_ORDER)).join(
        stored_months, "rate_month", "left_anti"
    )


def deduplicate_daily_rates(daily_rates: DataFrame) -> DataFrame:
    """Prepare the rate table for upserts by averaging the quotes of duplicate dates to 6 decimal places."""
    # Truncate to 7 decimal places first, so that the mean is rounded only once.
    means = {
        column: f"CAST((sum({column}) * 10000000 div nullif(count({column}), 0)) * 0.0000001 AS decimal(18,6))"
        for column in RATE_COLUMNS
    }
    return daily_rates.groupBy("rate_date").agg(
        *aliased_exprs(**means, change_type=literal(UNTOUCHED))
    )


def upsert_rates(stored_rates: DataFrame, wide_quotes: DataFrame) -> DataFrame:
    """Upsert the latest reported quotes into the rate table by ``rate_date``."""
    latest = latest_by_date(wide_quotes, RATE_COLUMNS, SHEET_ORDER)
    incoming = latest.selectExpr(
        "rate_date", f"struct({', '.join(RATE_COLUMNS)}) AS incoming"
    )
    change_type = f"""
        CASE WHEN incoming IS NULL THEN change_type
             WHEN change_type <> '{INSERTED}' THEN '{UPDATED}'
             ELSE '{INSERTED}' END AS change_type"""
    quotes = [
        f"coalesce(incoming.{column}, {column}) AS {column}" for column in RATE_COLUMNS
    ]
    return stored_rates.join(incoming, "rate_date", "full").selectExpr(
        "rate_date", *quotes, change_type
    )


def reconcile_quotes(wide_quotes: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Count reported quotes per month and series that match a stored quote, differ from all, or have none stored."""
    stored = (
        _unpivot_rates(daily_rates)
        .groupBy(*_QUOTE_KEYS)
        .agg(*aliased_exprs(stored="collect_set(value)"))
    )
    reported = _unpivot_rates(wide_quotes, *SHEET_ORDER)
    joined = join_lookup(
        reported,
        stored,
        daily_rates.count() * len(RATE_COLUMNS),
        _QUOTE_KEYS,
        struct(*SHEET_ORDER),
    )
    with_distance = joined.withColumn(
        "distance", expr("array_min(transform(stored, other -> abs(value - other)))")
    )
    series = expr(f"{string_array_literal(RATE_COLUMNS)}[place] AS series")
    return with_distance.groupBy(
        month_floor("rate_date").alias("rate_month"), series
    ).agg(
        *aliased_exprs(
            quotes="count(*)",
            agreeing="count_if(distance = 0)",
            differing="count_if(distance > 0)",
            unstored="count_if(distance IS NULL)",
            max_difference="max(distance)",
        )
    )


def _unpivot_rates(wide_quotes: DataFrame, *passthrough: str) -> DataFrame:
    """Unpivot the rate columns to one row per non-null quote. ``place`` is the series' index in ``RATE_COLUMNS``."""
    quotes = wide_quotes.selectExpr(
        "rate_date",
        *passthrough,
        f"posexplode(array({', '.join(RATE_COLUMNS)})) AS (place, value)",
    )
    return quotes.filter("value IS NOT NULL")
