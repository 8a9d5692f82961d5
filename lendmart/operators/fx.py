"""Exchange rates and the conversion of loans from USD to AUD.

A loan is converted at the mean rate of its issue month. If that month has no quotes, the loan is flagged; there is no
fallback rate.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, raise_error, when

from lendmart.functions.columns import column_function
from lendmart.functions.dates import month_floor
from lendmart.functions.numbers import exact_product, rounded_quotient
from lendmart.functions.sql import aliased_exprs
from lendmart.schemas import OTHER_CURRENCIES

# The values of fx_match_status.
RATE_FOUND = "ACTUAL_RBA_RATE_USED"
RATE_MISSING = "MISSING_EXCHANGE_RATE"

# Amounts that get a converted ``_aud`` column. Income is a borrower attribute, not a loan amount, and is not converted.
AMOUNT_NAMES = ("loan_amount", "estimated_revenue", "estimated_risk_amount")
CONVERSION_COLUMNS = [
    "aud_to_usd",
    "usd_to_aud",
    *(f"{amount}_aud" for amount in AMOUNT_NAMES),
    "fx_match_status",
]

RATE_SCALE = 10


@column_function
def non_zero(rate: Column) -> Column:
    """Return ``rate``, failing the job on zero, which has no inverse and would silently distort the monthly mean."""
    return when(
        rate == 0, raise_error("An exchange rate of zero cannot be inverted.")
    ).otherwise(rate)


@column_function
def reciprocal(rate: Column) -> Column:
    """Return the inverse exchange rate, rounded to 10 decimal places."""
    return rounded_quotient(lit(1), non_zero(rate), scale=RATE_SCALE)


def stage_rates(daily: DataFrame) -> DataFrame:
    """Add the inverse USD rate and the rate month to the daily rates, passing all other columns through."""
    other_columns = [
        column for column in daily.columns if column not in ("rate_date", "aud_to_usd")
    ]
    enriched = daily.withColumns(
        {"usd_to_aud": reciprocal("aud_to_usd"), "rate_month": month_floor("rate_date")}
    )
    return enriched.selectExpr(
        "rate_date", "aud_to_usd", "usd_to_aud", *other_columns, "rate_month"
    )


def monthly_rates(daily: DataFrame) -> DataFrame:
    """Compute each quoted month's mean rate and the inverse of that mean (not the mean of the inverses)."""
    monthly_totals = daily.groupBy(month_floor("rate_date").alias("rate_month")).agg(
        non_zero(F.sum(non_zero("aud_to_usd"))).alias("total"),
        *aliased_exprs(quotes="nullif(count(aud_to_usd), 0)"),
    )
    return monthly_totals.select(
        "rate_month",
        rounded_quotient("total", "quotes", scale=RATE_SCALE).alias("aud_to_usd"),
        rounded_quotient("quotes", "total", scale=RATE_SCALE).alias("usd_to_aud"),
    )


def attach_rates(df: DataFrame, monthly: DataFrame) -> DataFrame:
    """Left join the monthly rates on ``issue_month`` and add ``fx_match_status``, keeping every row exactly once.

    The join key is not truncated, so a mid-month date does not match. A month present in ``monthly`` counts as matched
    even if all its quotes are null. ``monthly`` has at most one row per calendar month regardless of data volume, so
    it is broadcast to avoid shuffling the loans.
    """
    joined = df.join(broadcast(monthly), expr("issue_month = rate_month"), "left")
    status = expr(f"if(rate_month IS NULL, '{RATE_MISSING}', '{RATE_FOUND}')")
    return joined.withColumn("fx_match_status", status).drop("rate_month")


def convert_loans(loans: DataFrame, monthly: DataFrame) -> DataFrame:
    """Append the exchange rates, exact AUD amounts and match status to each loan."""
    aud_exprs = [
        f"{amount}_usd * usd_to_aud AS {amount}_aud" for amount in AMOUNT_NAMES
    ]
    return attach_rates(loans, monthly).selectExpr(
        *loans.columns, "aud_to_usd", "usd_to_aud", *aud_exprs, "fx_match_status"
    )


def convert_totals(
    totals: DataFrame, monthly: DataFrame, amounts: Iterable[str] = ("loan_amount",)
) -> DataFrame:
    """Add ``total_<amount>_aud`` to rows that hold ``total_<amount>_usd`` for one ``issue_month`` each.

    All loans in a month share a rate and nothing is rounded, so this equals the sum of the converted loans while
    multiplying once per group instead of once per loan.
    """
    return attach_rates(totals, monthly).withColumns(
        {
            f"total_{amount}_aud": exact_product(f"total_{amount}_usd", "usd_to_aud")
            for amount in amounts
        }
    )


def monthly_cross_rates(daily: DataFrame) -> DataFrame:
    """Compute monthly ``usd_to_<x>`` cross rates as each currency's mean quote divided by the mean USD quote."""

    def mean_quote_sql(currency: str) -> str:
        return f"try_divide(double(sum(aud_to_{currency})), count(aud_to_{currency}))"

    rate_exprs = {
        f"usd_to_{x}": f"try_divide({mean_quote_sql(x)}, {mean_quote_sql('usd')})"
        for x in OTHER_CURRENCIES
    }
    return daily.groupBy(month_floor("rate_date").alias("rate_month")).agg(
        *aliased_exprs(**rate_exprs)
    )
