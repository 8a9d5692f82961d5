"""AUD conversion and time-series reports for the loan portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendmart.datasets import BUSINESS_STRUCTURE
from lendmart.operators import fx, marts, portfolio
from lendmart.plans.inputs import Inputs


def stage_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily FX rates with inverse rate and month columns."""
    return fx.stage_rates(Inputs(spark, data_dir).daily_rates())


def fx_monthly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily quotes to one conversion rate per month."""
    return Inputs(spark, data_dir).monthly_rates()


def loans_in_aud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each loan to AUD at its issue month's mean rate, flagging loans with no matching rate."""
    return Inputs(spark, data_dir).loans_in_aud()


def portfolio_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio mart: monthly counts, USD and AUD totals, FX rate coverage and outcomes."""
    return Inputs(spark, data_dir).portfolio_mart()


def portfolio_with_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive mart: monthly lending joined to the national economic indicators."""
    inputs = Inputs(spark, data_dir)
    return marts.executive_mart(inputs.portfolio_mart(), inputs.macro_mart())


def portfolio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the portfolio to month, quarter, year and grand totals, per loan purpose and across all purposes."""
    inputs = Inputs(spark, data_dir)
    return portfolio.rollup(inputs.loans(), inputs.monthly_rates())


def portfolio_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and yearly growth, cumulative volume and the trailing twelve-month bad rate."""
    return portfolio.monthly_trends(Inputs(spark, data_dir).loans())


def portfolio_multi_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert monthly lending totals to each of the other quoted currencies."""
    inputs = Inputs(spark, data_dir)
    return portfolio.multi_currency_totals(inputs.loans(), inputs.daily_rates())


def fx_translation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the year-over-year change in AUD lending into constant-currency growth and the FX effect."""
    inputs = Inputs(spark, data_dir)
    return portfolio.translation_effect(inputs.loans(), inputs.monthly_rates())


def fx_rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounds on the error in monthly AUD lending caused by converting at the monthly mean rate."""
    inputs = Inputs(spark, data_dir)
    return portfolio.rate_sensitivity(
        inputs.loans(), inputs.monthly_rates(), inputs.daily_rates()
    )


def fx_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive months without a valid FX rate, and the unconverted loan volume in each gap."""
    inputs = Inputs(spark, data_dir)
    return portfolio.find_rate_coverage_gaps(inputs.loans(), inputs.daily_rates())


def annual_portfolio_with_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join yearly lending to the business counts, whose annual grain excludes them from the monthly marts."""
    inputs = Inputs(spark, data_dir)
    return portfolio.annual_with_structure(
        inputs.loans(), inputs.monthly_rates(), inputs.dimension(BUSINESS_STRUCTURE)
    )
