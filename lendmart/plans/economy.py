"""National and regional economic indicators and their relationship to lending."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendmart.datasets import (
    BUSINESS_STRUCTURE,
    BUSINESS_TURNOVER,
    LABOUR_FORCE,
    MONTHLY_DATASETS,
    TURNOVER_CHANGE,
)
from lendmart.jobs.layers import write_mart
from lendmart.models import comovement, seasonal
from lendmart.operators import economy, marts, observations, portfolio
from lendmart.operators.frames import union_all, drop_audit_columns
from lendmart.plans.inputs import Inputs
from lendmart.sources.warehouse import Warehouse


def national_labour_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labour observations underlying the macro mart, for drill-down."""
    return observations.filter_series(
        Inputs(spark, data_dir).dimension(LABOUR_FORCE), marts.NATIONAL_LABOUR
    )


def turnover_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national turnover index and its change by month."""
    return marts.turnover_indicators(
        Inputs(spark, data_dir).dimension(BUSINESS_TURNOVER)
    )


def labour_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four national labour indicators by month."""
    return marts.labour_indicators(Inputs(spark, data_dir).dimension(LABOUR_FORCE))


def macro_context_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the macro mart: national turnover and labour indicators joined by month."""
    return Inputs(spark, data_dir).macro_mart()


def labour_age_band_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the macro mart's labour figures (the maximum across age bands) differ from the published totals."""
    return economy.age_band_bias(Inputs(spark, data_dir).dimension(LABOUR_FORCE))


def regional_labour_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labour indicators by region, with the year-over-year change and the gap to the national rate."""
    return economy.regional_labour(Inputs(spark, data_dir).dimension(LABOUR_FORCE))


def weighted_turnover_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's turnover index with industries weighted by business count, plus the unweighted mean."""
    inputs = Inputs(spark, data_dir)
    return economy.weighted_turnover(
        inputs.dimension(BUSINESS_TURNOVER), inputs.dimension(BUSINESS_STRUCTURE)
    )


def macro_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate monthly lending with each national indicator, at lags of up to a year."""
    inputs = Inputs(spark, data_dir)
    return economy.macro_correlations(
        portfolio.monthly_performance(inputs.loans()), inputs.macro_mart()
    )


def leading_indicator_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each monthly series as a leading indicator of the portfolio's bad rate."""
    inputs = Inputs(spark, data_dir)
    return economy.leading_indicators(
        portfolio.monthly_performance(inputs.loans()), inputs.monthly_series()
    )


def industry_comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group industries with correlated turnover changes within each region."""
    changes = economy.industry_means(
        Inputs(spark, data_dir).dimension(BUSINESS_TURNOVER), TURNOVER_CHANGE
    )
    return comovement.find_comovement_groups(changes)


def indicator_forecast(
    spark: SparkSession, data_dir: str, last_known: date = date(2019, 6, 1)
) -> DataFrame:
    """Forecast each monthly labour series one year ahead and return the forecasts with the actuals."""
    return seasonal.forecast(
        Inputs(spark, data_dir).monthly_series([LABOUR_FORCE]), last_known
    ).drop("dataset")


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust the monthly series that are published without an adjusted version."""
    inputs = Inputs(spark, data_dir)
    return seasonal.seasonally_adjust(
        union_all(
            seasonal.collect_unadjusted_series(inputs.staged(ds), ds)
            for ds in MONTHLY_DATASETS
        )
    )


def macro_mart_with_adjusted_series(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish national and regional indicators, computing and flagging any missing seasonally adjusted series."""
    inputs = Inputs(spark, data_dir)
    adjusted_dfs = (
        seasonal.build_adjusted_observations(inputs.staged(ds), ds)
        for ds in (BUSINESS_TURNOVER, LABOUR_FORCE)
    )
    mart = write_mart(
        Warehouse(spark, warehouse_dir),
        "mart_regional_macro",
        marts.regional_macro_mart(*adjusted_dfs),
    )
    return drop_audit_columns(mart)
