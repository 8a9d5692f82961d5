"""Regional and weighted economic indicators, and correlations between indicators and loan performance."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from lendmart import datasets
from lendmart.functions.aggregates import correlation, mean
from lendmart.functions.dates import month_from_index, month_from_parts, month_index
from lendmart.functions.sql import literal, aliased_exprs
from lendmart.operators.marts import (
    ADJUSTED_MONTHLY,
    INDICATORS,
    LABOUR_INDICATORS,
    NATIONAL_LABOUR,
    measure_aggregates,
)
from lendmart.operators.observations import filter_series
from lendmart.operators.series import SERIES_KEYS, with_month_index

METRICS = ("loan_count", "bad_rate")


def regional_labour(labour_dim: DataFrame) -> DataFrame:
    """Return regional labour indicators in base units, with the unemployment rate's yearly change and national gap."""
    totals = filter_series(
        labour_dim.filter(
            r"region_code IS NOT NULL AND unit_multiplier_code RLIKE r'\A[0-9]\z'"
        ),
        {
            **ADJUSTED_MONTHLY,
            "sex_label": datasets.ALL_PERSONS,
            "age_code": datasets.TOTAL_CODE,
        },
    )
    # Appending an exponent to the string rounds only once. Outside ANSI mode, tiny values already have an exponent.
    shifted = "try_cast(concat(obs_value, 'e', unit_multiplier_code) AS double)"
    multiplied = "double(obs_value) * pow(10, int(unit_multiplier_code))"
    scaled = with_month_index(totals).withColumn(
        "obs_value", expr(f"coalesce({shifted}, {multiplied})")
    )
    regional = scaled.groupBy("region_code", "month").agg(
        *measure_aggregates(LABOUR_INDICATORS, F.max)
    )
    national = regional.filter(col("region_code") == datasets.NATIONAL_REGION_CODE)
    national_rates = broadcast(
        national.selectExpr("month", "unemployment_rate AS national_rate")
    )
    prior_year_window = "OVER (PARTITION BY region_code ORDER BY month RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING)"
    return regional.join(national_rates, "month", "left").select(
        "region_code",
        month_from_index("month").alias("period_month"),
        *LABOUR_INDICATORS,
        *aliased_exprs(
            year_change=f"unemployment_rate - max(unemployment_rate) {prior_year_window}",
            national_gap="unemployment_rate - national_rate",
        ),
    )


def age_band_bias(labour_dim: DataFrame) -> DataFrame:
    """Find the months in which a macro mart labour indicator comes from one age band instead of the all-ages total.

    The mart takes the maximum over all bands, which for a rate is usually not the published total.
    """
    indicators = labour_dim.filter(
        col("measure_label").isin(*LABOUR_INDICATORS.values())
    )
    month = month_from_parts("period_year", "period_month").alias("period_month")
    aggregates = aliased_exprs(
        mart_value="max(obs_value)",
        all_ages_value=f"max(obs_value) FILTER (WHERE age_code = '{datasets.TOTAL_CODE}')",
    )
    monthly = (
        filter_series(indicators, NATIONAL_LABOUR)
        .groupBy(month, "measure_label")
        .agg(*aggregates)
    )
    biased = monthly.filter(
        "period_month IS NOT NULL AND NOT mart_value <=> all_ages_value"
    )
    return biased.withColumn(
        "overstatement", expr("double(mart_value) - double(all_ages_value)")
    )


def industry_means(turnover_dim: DataFrame, measure: str) -> DataFrame:
    """Compute the mean seasonally adjusted ``value`` of a turnover measure per region, industry and ``month`` index."""
    valid_turnover = turnover_dim.filter(
        "region_code IS NOT NULL AND industry_code IS NOT NULL"
    )
    observations = with_month_index(
        filter_series(valid_turnover, {**ADJUSTED_MONTHLY, "measure_label": measure})
    )
    return observations.groupBy("region_code", "industry_code", "month").agg(
        mean("obs_value").alias("value")
    )


def weighted_turnover(turnover_dim: DataFrame, structure_dim: DataFrame) -> DataFrame:
    """Average each region's monthly turnover index across industries, unweighted and weighted by business count."""
    indexes = industry_means(turnover_dim, datasets.TURNOVER_INDEX)
    condition = "region_code = region AND industry_code = industry AND month div 12 BETWEEN first_year AND last_year"
    weighted = indexes.join(_business_weights(structure_dim), expr(condition), "left")
    return weighted.groupBy(
        "region_code", month_from_index("month").alias("period_month")
    ).agg(
        *aliased_exprs(
            industries="count(*)",
            plain_index="avg(value)",
            weighted_industries="count(weight)",
            weighted_index="sum(value * weight) / sum(weight)",
        )
    )


def _business_weights(structure_dim: DataFrame) -> DataFrame:
    """Return each published business count as a weight, effective from its own year until the next published count."""
    counts = filter_series(
        structure_dim.filter("obs_value > 0 AND period_year IS NOT NULL"),
        {
            "measure_label": datasets.BUSINESS_COUNT,
            "employment_size_code": datasets.TOTAL_CODE,
            "innovation_status_code": datasets.TOTAL_CODE,
        },
    )
    keys = aliased_exprs(
        region="region_code", industry="industry_code", first_year="period_year"
    )
    yearly_weights = counts.groupBy(*keys).agg(
        *aliased_exprs(weight="double(max(obs_value))")
    )
    next_year = "lead(first_year, 1, 10000) OVER (PARTITION BY region, industry ORDER BY first_year)"
    return yearly_weights.selectExpr("*", f"{next_year} - 1 AS last_year")


def macro_correlations(
    performance: DataFrame, macro: DataFrame, max_lag: int = 12, min_months: int = 3
) -> DataFrame:
    """Correlate each monthly lending metric with each national indicator lagged by 0 to ``max_lag`` months."""

    def unpivot_sql(columns: Iterable[str]) -> str:
        return (
            "explode(map("
            + ", ".join(f"{literal(column)}, double({column})" for column in columns)
            + "))"
        )

    metrics = _lag_performance(performance, range(max_lag + 1))
    indicators = macro.withColumn("month", month_index("period_month"))
    # One placeholder row per lag keeps every combination in the result, even those with no paired observations.
    placeholders = performance.sparkSession.range(0, max_lag + 1, 1, 1).selectExpr(
        "int(id) AS lag_months"
    )
    joined = indicators.join(metrics, "month").unionByName(
        placeholders, allowMissingColumns=True
    )
    pairs = (
        joined.selectExpr("*", f"{unpivot_sql(METRICS)} AS (metric, x)")
        .selectExpr("*", f"{unpivot_sql(INDICATORS)} AS (indicator, y)")
        .withColumns(
            {"x": expr("if(y IS NULL, NULL, x)"), "y": expr("if(x IS NULL, NULL, y)")}
        )
    )
    correlations = _correlate(pairs, ["metric", "indicator", "lag_months"])
    return correlations.withColumn(
        "correlation", expr(f"if(months >= {min_months}, correlation, NULL)")
    )


def leading_indicators(
    performance: DataFrame,
    values: DataFrame,
    lags: Iterable[int] = (0, 3, 6, 12),
    min_months: int = 24,
) -> DataFrame:
    """Correlate the monthly bad rate with every series lagged by each of ``lags``, dropping undefined correlations."""
    bad_rates = _lag_performance(performance.filter("bad_rate IS NOT NULL"), lags)
    pairs = values.selectExpr("*", "double(obs_value) AS y").join(
        bad_rates.withColumnRenamed("bad_rate", "x"), "month"
    )
    return _correlate(pairs, [*SERIES_KEYS, "lag_months"]).filter(
        f"months >= {min_months} AND correlation IS NOT NULL"
    )


def _lag_performance(performance: DataFrame, lags: Iterable[int]) -> DataFrame:
    """Shift the ``month`` join key back by each lag. The result has only one row per month and lag, so broadcast it."""
    exploded = performance.selectExpr(
        "*", f"explode(array({', '.join(map(str, lags))})) AS lag_months"
    )
    return broadcast(exploded.withColumn("month", expr("month - lag_months")))


def _correlate(pairs: DataFrame, keys: list[str]) -> DataFrame:
    coefficient = correlation("x", "y").alias("correlation")
    return pairs.groupBy(*keys).agg(*aliased_exprs(months="int(count(x))"), coefficient)
