"""Views of lending over time and across currencies.

Each view first aggregates the loans by month, or by month and a few codes. Later steps, including the unpartitioned
windows, therefore scale with the number of months rather than the number of loans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from lendmart import datasets
from lendmart.functions.dates import month_floor, month_from_index, month_index
from lendmart.functions.numbers import exact_product
from lendmart.functions.sql import aliased_exprs
from lendmart.operators.fx import convert_totals, monthly_cross_rates
from lendmart.operators.observations import filter_series
from lendmart.schemas import OTHER_CURRENCIES

# Additive loan measures. A loan is resolved once it is known to be good (0) or bad (1).
_ADDITIVE_MEASURES = {
    "loan_count": "count(*)",
    "amount_count": "count(loan_amount_usd)",
    "total_loan_amount_usd": "sum(loan_amount_usd)",
    "bad_loans": "count_if(default_flag = 1)",
    "resolved_loans": "count_if(default_flag IN (0, 1))",
}

# Measures for rolling converted totals up to a coarser grain.
ROLLUP_MEASURES = {
    "loan_count": "sum(loan_count)",
    "converted_count": "sum(if(usd_to_aud IS NULL, 0, amount_count))",
    "total_loan_amount_usd": "CAST(sum(total_loan_amount_usd) AS decimal(28,2))",
    "total_loan_amount_aud": "sum(total_loan_amount_aud)",
    "bad_rate": "try_divide(sum(bad_loans), sum(resolved_loans))",
}


def loan_totals(loans: DataFrame, *keys: Column | str, **aggregates: str) -> DataFrame:
    """Aggregate counts, USD volume and outcomes by ``keys``, with any extra SQL ``aggregates``."""
    return loans.groupBy(*keys).agg(*aliased_exprs(**_ADDITIVE_MEASURES, **aggregates))


def rollup(loans: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Roll up totals by month, quarter, year and overall, both per loan purpose and across all purposes."""
    totals = convert_totals(
        loan_totals(loans, "issue_month", "loan_purpose_key"), monthly_rates
    )
    periods = ", ".join(
        f"'{grain}', trunc(issue_month, '{grain}')"
        for grain in ("month", "quarter", "year")
    )
    stacked = totals.selectExpr(
        "*", f"stack(4, {periods}, 'all', NULL) AS (grain, period_start)"
    )
    period_keys = ["grain", "period_start"]
    grouped = stacked.groupingSets(
        [[*period_keys, "loan_purpose_key"], period_keys],
        *period_keys,
        "loan_purpose_key",
    )
    rolled_up = grouped.agg(
        *aliased_exprs(all_purposes="grouping(loan_purpose_key) = 1", **ROLLUP_MEASURES)
    )
    return rolled_up.selectExpr(
        *period_keys, "all_purposes", "loan_purpose_key", *ROLLUP_MEASURES
    )


def monthly_trends(loans: DataFrame) -> DataFrame:
    """Compute volume, growth, running total and trailing bad rate for every month from the first to the last."""
    months = _dense_monthly_totals(loans).withColumn(
        "amount_usd", expr("coalesce(total_loan_amount_usd, 0)")
    )

    def build_growth_expr(lag: int) -> str:
        prior_amount = f"lag(amount_usd, {lag}) OVER (ORDER BY month)"
        return (
            f"try_divide(double(amount_usd - {prior_amount}), double({prior_amount}))"
        )

    trailing_window = "OVER (ORDER BY month ROWS 11 PRECEDING)"
    return months.select(
        month_from_index("month").alias("period_month"),
        *aliased_exprs(
            loan_count="coalesce(loan_count, 0)",
            amount_usd="CAST(amount_usd AS decimal(38,2))",
            cumulative_amount_usd="sum(amount_usd) OVER (ORDER BY month)",
            month_growth=build_growth_expr(1),
            year_growth=build_growth_expr(12),
            trailing_bad_rate=f"try_divide(sum(bad_loans) {trailing_window}, sum(resolved_loans) {trailing_window})",
        ),
    )


def find_rate_coverage_gaps(loans: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Find runs of consecutive months with no usable rate in the loans' date range, with their unconverted totals."""
    quote_counts = daily_rates.groupBy(month_index("rate_date").alias("month")).agg(
        *aliased_exprs(quotes="count(aud_to_usd)")
    )
    gap_months = (
        _dense_monthly_totals(loans)
        .join(broadcast(quote_counts), "month", "left")
        .filter("coalesce(quotes, 0) = 0")
    )
    gaps = gap_months.withColumn(
        "run", expr("month - row_number() OVER (ORDER BY month)")
    ).groupBy("run")
    return gaps.agg(
        month_from_index(F.min("month")).alias("gap_start"),
        month_from_index(F.max("month")).alias("gap_end"),
        *aliased_exprs(
            months="int(count(*))",
            null_rate_months="int(count(quotes))",
            loan_count="coalesce(sum(loan_count), 0)",
            total_loan_amount_usd=ROLLUP_MEASURES["total_loan_amount_usd"],
        ),
    ).drop("run")


def multi_currency_totals(loans: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Convert monthly loan totals to each of ``OTHER_CURRENCIES``. The amount is null if the month has no quote."""
    totals = loan_totals(loans.filter("issue_month IS NOT NULL"), "issue_month")
    with_rates = totals.join(
        broadcast(monthly_cross_rates(daily_rates)),
        expr("issue_month = rate_month"),
        "left",
    )
    rates = ", ".join(
        f"'{currency.upper()}', usd_to_{currency}" for currency in OTHER_CURRENCIES
    )
    return with_rates.selectExpr(
        "*", f"explode(map({rates})) AS (currency, usd_to_currency)"
    ).selectExpr(
        "issue_month",
        "currency",
        "loan_count",
        "total_loan_amount_usd",
        "usd_to_currency",
        "double(total_loan_amount_usd) * usd_to_currency AS total_loan_amount",
    )


def translation_effect(loans: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Split each month's year-on-year change in AUD lending into volume and rate effects that add up exactly."""
    totals = convert_totals(loan_totals(loans, "issue_month"), monthly_rates).filter(
        "total_loan_amount_aud IS NOT NULL"
    )
    prior_year_window = (
        "OVER (ORDER BY month RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING)"
    )
    with_prior_year = totals.withColumn("month", month_index("issue_month")).selectExpr(
        "*",
        f"max(total_loan_amount_usd) {prior_year_window} AS prior_usd",
        f"max(usd_to_aud) {prior_year_window} AS prior_rate",
        f"max(total_loan_amount_aud) {prior_year_window} AS prior_amount_aud",
    )
    usd = col("total_loan_amount_usd")
    prior_rate = col("prior_rate")
    return with_prior_year.filter("prior_amount_aud IS NOT NULL").select(
        "issue_month",
        col("total_loan_amount_aud").alias("amount_aud"),
        "prior_amount_aud",
        exact_product(usd - col("prior_usd"), prior_rate).alias("volume_effect_aud"),
        exact_product(usd, col("usd_to_aud") - prior_rate).alias("rate_effect_aud"),
    )


def rate_sensitivity(
    loans: DataFrame, monthly_rates: DataFrame, daily_rates: DataFrame
) -> DataFrame:
    """Revalue each converted month's lending in AUD at that month's highest, lowest and last quote.

    Loans have only an issue month, so these values bound the error of converting at the monthly mean rate.
    """
    quote_aggs = aliased_exprs(
        highest="max(aud_to_usd)",
        lowest="min(aud_to_usd)",
        last="max(struct(rate_date, aud_to_usd)).aud_to_usd",
    )
    quotes = (
        daily_rates.filter("aud_to_usd > 0")
        .groupBy(month_floor("rate_date").alias("issue_month"))
        .agg(*quote_aggs)
    )
    totals = convert_totals(loan_totals(loans, "issue_month"), monthly_rates)
    amounts = {
        f"aud_at_{quote}_quote": f"double(total_loan_amount_usd) / double({quote})"
        for quote in ("highest", "lowest", "last")
    }
    return totals.join(broadcast(quotes), "issue_month").select(
        "issue_month",
        "total_loan_amount_usd",
        "total_loan_amount_aud",
        *aliased_exprs(**amounts),
    )


def annual_with_structure(
    loans: DataFrame, monthly_rates: DataFrame, structure_dim: DataFrame
) -> DataFrame:
    """Join yearly loan totals to the national business counts, which are published only annually."""
    totals = convert_totals(
        loan_totals(loans.filter("issue_month IS NOT NULL"), "issue_month"),
        monthly_rates,
    )
    annual_totals = (
        totals.groupBy(expr("year(issue_month) AS issue_year"))
        .agg(*aliased_exprs(**ROLLUP_MEASURES))
        .drop("converted_count")
    )
    return annual_totals.join(
        _national_business_counts(structure_dim), "issue_year", "left"
    ).fillna({"industries": 0})


def monthly_performance(loans: DataFrame) -> DataFrame:
    """Return ``loan_count`` and ``bad_rate`` per ``month`` index, using only loans dated on the first of a month."""
    totals = loan_totals(loans.filter("day(issue_month) = 1"), "issue_month")
    bad_rate = aliased_exprs(bad_rate="try_divide(bad_loans, resolved_loans)")
    return totals.select(
        month_index("issue_month").alias("month"), "loan_count", *bad_rate
    )


def _national_business_counts(structure_dim: DataFrame) -> DataFrame:
    """Sum the total and innovating business counts per year, over the industries for which both are published."""
    counts = filter_series(
        structure_dim.filter("industry_code IS NOT NULL"),
        {
            "region_label": datasets.NATIONAL_REGION,
            "measure_label": datasets.BUSINESS_COUNT,
            "employment_size_code": datasets.TOTAL_CODE,
        },
    )
    industries = counts.groupBy(expr("period_year AS issue_year"), "industry_code").agg(
        *aliased_exprs(
            total=f"max(obs_value) FILTER (WHERE innovation_status_code = '{datasets.TOTAL_CODE}')",
            innovating=f"max(obs_value) FILTER (WHERE innovation_status_code = '{datasets.INNOVATING_CODE}')",
        )
    )
    by_year = industries.filter("total IS NOT NULL AND innovating IS NOT NULL").groupBy(
        "issue_year"
    )
    return by_year.agg(
        *aliased_exprs(
            industries="count(*)",
            businesses="sum(total)",
            innovating_businesses="sum(innovating)",
        )
    )


def _dense_monthly_totals(loans: DataFrame) -> DataFrame:
    """Return ``loan_totals`` for every ``month`` index from first to last, with nulls for months without loans."""
    totals = loan_totals(
        loans.filter("issue_month IS NOT NULL"),
        month_index("issue_month").alias("active"),
    )
    spans = totals.selectExpr(
        "*", "coalesce(lead(active) OVER (ORDER BY active) - 1, active) AS until"
    )
    months = spans.selectExpr("*", "explode(sequence(active, until)) AS month")
    return months.selectExpr(
        "month",
        *(f"if(month = active, {name}, NULL) AS {name}" for name in _ADDITIVE_MEASURES),
    )
