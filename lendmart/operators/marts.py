"""Build the three monthly marts: portfolio, macro, and the executive mart that joins them."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    mode,
    struct,
    when,
)

from lendmart import datasets
from lendmart.functions.aggregates import mean
from lendmart.functions.dates import month_from_parts
from lendmart.functions.sql import literal, aliased_exprs
from lendmart.operators.frames import union_with_label, drop_audit_columns
from lendmart.operators.fx import AMOUNT_NAMES, RATE_FOUND, RATE_MISSING, convert_totals
from lendmart.operators.observations import filter_series

PORTFOLIO_COLUMNS = [
    "issue_month",
    "loan_count",
    *(
        f"total_{amount}_{currency}"
        for amount in AMOUNT_NAMES
        for currency in ("usd", "aud")
    ),
    "avg_applied_usd_to_aud",
    "actual_rba_rate_used_count",
    "missing_exchange_rate_count",
    "bad_loan_count",
    "good_loan_count",
    "avg_dti",
]

# Series filters for the macro mart, and the source measure label for each indicator.
ADJUSTED_MONTHLY = {
    "adjustment_type_label": datasets.SEASONALLY_ADJUSTED,
    "freq_code": "M",
}
NATIONAL_TURNOVER = {"region_label": datasets.NATIONAL_REGION, **ADJUSTED_MONTHLY}
NATIONAL_LABOUR = {**NATIONAL_TURNOVER, "sex_label": datasets.ALL_PERSONS}
TURNOVER_INDICATORS = {
    "business_turnover_index": datasets.TURNOVER_INDEX,
    "business_turnover_pct_change": datasets.TURNOVER_CHANGE,
}
LABOUR_INDICATORS = {
    "unemployment_rate": datasets.UNEMPLOYMENT_RATE,
    "participation_rate": datasets.PARTICIPATION_RATE,
    "employed_persons": datasets.EMPLOYED_PERSONS,
    "labour_force_persons": datasets.LABOUR_FORCE_PERSONS,
}
INDICATORS = [*TURNOVER_INDICATORS, *LABOUR_INDICATORS]

_USD_MEASURES = {
    "loan_count": "count(*)",
    **{f"total_{amount}_usd": f"sum({amount}_usd)" for amount in AMOUNT_NAMES},
    "bad_loan_count": "count_if(default_flag = 1)",
    "good_loan_count": "count_if(default_flag = 0)",
    "avg_dti": "try_divide(double(sum(debt_to_income_ratio)), count(debt_to_income_ratio))",
}


def portfolio_totals(loans: DataFrame) -> DataFrame:
    """Aggregate the monthly portfolio measures that need no FX rates. ``loans`` may be a streaming DataFrame."""
    return loans.groupBy("issue_month").agg(*aliased_exprs(**_USD_MEASURES))


def portfolio_from_totals(totals: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Add AUD totals and rate coverage to the output of ``portfolio_totals``."""
    coverage = aliased_exprs(
        avg_applied_usd_to_aud="double(usd_to_aud)",
        actual_rba_rate_used_count=f"if(fx_match_status = '{RATE_FOUND}', loan_count, 0)",
        missing_exchange_rate_count=f"if(fx_match_status = '{RATE_MISSING}', loan_count, 0)",
    )
    return (
        convert_totals(totals, monthly_rates, AMOUNT_NAMES)
        .select("*", *coverage)
        .selectExpr(*PORTFOLIO_COLUMNS)
    )


def portfolio_mart(loans: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Build the portfolio mart, one row per stored ``issue_month``. Without a rate, AUD totals are null, not zero."""
    return portfolio_from_totals(portfolio_totals(loans), monthly_rates)


def portfolio_from_fact(fact: DataFrame, **aggregates: str) -> DataFrame:
    """Build the portfolio mart from converted loans at their stored rates, with any extra SQL ``aggregates``."""
    measures = aliased_exprs(
        **_USD_MEASURES,
        **{f"total_{amount}_aud": f"sum({amount}_aud)" for amount in AMOUNT_NAMES},
        avg_applied_usd_to_aud="double(avg(usd_to_aud))",
        actual_rba_rate_used_count=f"count_if(fx_match_status = '{RATE_FOUND}')",
        missing_exchange_rate_count=f"count_if(fx_match_status = '{RATE_MISSING}')",
        **aggregates,
    )
    return (
        fact.groupBy("issue_month")
        .agg(*measures)
        .selectExpr(*PORTFOLIO_COLUMNS, *aggregates)
    )


def measure_aggregates(
    measures: Mapping[str, str], agg_func: Callable[[Column], Column]
) -> list[Column]:
    """Return a conditional aggregate of ``obs_value`` per measure label. Unlike ``pivot``, this needs only one shuffle."""
    values = {
        name: f"if(measure_label = {literal(label)}, obs_value, NULL)"
        for name, label in measures.items()
    }
    return [agg_func(expr(value)).alias(name) for name, value in values.items()]


def pivot_measures(
    dim: DataFrame, measures: Mapping[str, str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Pivot to one row per month and one column per measure. Months with none of the ``measures`` get nulls."""
    month = month_from_parts("period_year", "period_month")
    return dim.groupBy(month.alias("period_month")).agg(
        *measure_aggregates(measures, agg_func)
    )


def turnover_indicators(turnover_dim: DataFrame) -> DataFrame:
    """Return monthly national turnover as an unweighted industry mean, since no all-industry total is published."""
    return pivot_measures(
        filter_series(turnover_dim, NATIONAL_TURNOVER), TURNOVER_INDICATORS, mean
    )


def labour_indicators(labour_dim: DataFrame) -> DataFrame:
    """Return monthly national labour indicators, taking the maximum of each across age bands."""
    return pivot_measures(
        filter_series(labour_dim, NATIONAL_LABOUR), LABOUR_INDICATORS, F.max
    )


def macro_mart(turnover_dim: DataFrame, labour_dim: DataFrame) -> DataFrame:
    """Full outer join turnover and labour indicators on month. Null months never match, leaving one row per side."""
    return turnover_indicators(turnover_dim).join(
        labour_indicators(labour_dim), "period_month", "full"
    )


def regional_macro_mart(turnover: DataFrame, labour: DataFrame) -> DataFrame:
    """Aggregate the indicators by region and month from observations with an ``adjusted_here`` flag.

    ``<indicator>_adjusted_here`` is true if a mean includes a flagged value, or only flagged values reach a maximum.
    """
    sources = {
        "turnover": turnover,
        "labour": filter_series(labour, {"sex_label": datasets.ALL_PERSONS}),
    }
    aggregates = [mode("region_label", deterministic=True).alias("region_label")]
    for source, indicators in (
        ("turnover", TURNOVER_INDICATORS),
        ("labour", LABOUR_INDICATORS),
    ):
        for name, label in indicators.items():
            is_match = (col("side") == source) & (col("measure_label") == label)
            value = when(is_match, col("obs_value"))
            is_adjusted = when(is_match, col("adjusted_here"))
            if source == "turnover":
                value_agg = mean(value)
                flag_agg = bool_or(is_adjusted)
            else:
                value_agg = F.max(value)
                flag_agg = max_by(is_adjusted, struct(value, ~is_adjusted))
            aggregates += [
                value_agg.alias(name),
                coalesce(flag_agg, lit(False)).alias(f"{name}_adjusted_here"),
            ]
    return (
        union_with_label(sources, "side")
        .filter("region_code IS NOT NULL")
        .groupBy("region_code", "period_month")
        .agg(*aggregates)
    )


def executive_mart(portfolio: DataFrame, macro: DataFrame) -> DataFrame:
    """Left join the indicators to each portfolio month. ``macro`` is broadcast, as its monthly grain keeps it small."""
    indicators = broadcast(macro.selectExpr("period_month AS issue_month", *INDICATORS))
    return drop_audit_columns(portfolio).join(indicators, "issue_month", "left")
