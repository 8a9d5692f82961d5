"""Seasonal adjustment and forecasting of monthly series using classical decomposition.

Spark aggregates the observations to one value per series and month, then collects each series into a ``points`` array
whose size is bounded by the number of months. Executors fit the series with numpy, one Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, max_by, posexplode, struct

from lendmart import datasets
from lendmart.datasets import Dataset
from lendmart.functions.dates import month_from_index, month_from_parts
from lendmart.functions.sql import aliased_exprs
from lendmart.operators.marts import ADJUSTED_MONTHLY
from lendmart.operators.observations import matches_labels, series_key
from lendmart.operators.series import SERIES_KEYS, series_columns, with_month_index
from lendmart.shipping import pickle_modules_by_value

MIN_OBSERVATIONS = 24
# Values more than this many median monthly steps from all four neighbours are outliers and are excluded from the fit.
OUTLIER_THRESHOLD_STEPS = 15
# The trend is a centred 2x12 moving average, defined where at least MIN_TREND_MONTHS of its 13 months have data.
TREND_WEIGHTS = (1, *[2] * 11, 1)
MIN_TREND_MONTHS = 11

_POINTS_EXPR = (
    "sort_array(collect_list(struct(month, double(obs_value) AS level, obs_value)))"
)


def collect_unadjusted_series(observations: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the ``points`` of each 'Original' series that has no published seasonally adjusted version."""
    family_key = series_key(
        code for code in dataset.series_codes if code != "adjustment_type_code"
    ).alias("family")
    # Adjusted series are only needed for an existence check, so group all their rows under a null month.
    month = expr(
        f"if(adjustment_type_label = '{datasets.SEASONALLY_ADJUSTED}', NULL, month) AS month"
    )
    is_original = f"bool_or(adjustment_type_label = '{datasets.UNADJUSTED}')"
    grouped = with_month_index(observations).groupBy(
        *series_columns(dataset), family_key, month
    )
    values = grouped.agg(
        *aliased_exprs(obs_value="max(obs_value)", original=is_original)
    ).filter("obs_value IS NOT NULL")
    series = values.groupBy(*SERIES_KEYS, "family").agg(
        *aliased_exprs(
            points=_POINTS_EXPR,
            original="bool_or(original)",
            adjusted="bool_or(month IS NULL)",
        )
    )
    flagged = series.withColumn(
        "adjusted", expr("bool_or(adjusted) OVER (PARTITION BY family)")
    )
    return flagged.filter("original AND NOT adjusted").select(*SERIES_KEYS, "points")


def seasonally_adjust(series: DataFrame) -> DataFrame:
    """Remove the seasonal component from each series, returning one row per point.

    Strictly positive series are divided by their ``seasonal_factor`` (``multiplicative``); for all others the factor
    is subtracted (``additive``). If the history is ``too_short`` to estimate the factor, the adjusted value is null.
    """
    flagged = series.withColumn("additive", expr("array_min(points.level) <= 0"))
    levels = expr(
        "if(additive, points.level, transform(points.level, level -> ln(level)))"
    )
    fitted = flagged.withColumn(
        "pattern", _make_series_udf(_fit_seasonal_pattern)("points.month", levels)
    )
    points = fitted.selectExpr(*SERIES_KEYS, "additive", "pattern", "inline(points)")
    return points.withColumn("effect", expr("nanvl(pattern[month % 12], NULL)")).select(
        *SERIES_KEYS,
        month_from_index("month").alias("period_month"),
        "obs_value",
        *aliased_exprs(
            method="CASE WHEN effect IS NULL THEN 'too_short' WHEN additive THEN 'additive' ELSE 'multiplicative' END",
            seasonal_factor="if(additive, effect, exp(effect))",
            adjusted_value="if(additive, level - effect, level / exp(effect))",
        ),
    )


def build_adjusted_observations(staged: DataFrame, dataset: Dataset) -> DataFrame:
    """Union the published seasonally adjusted observations with computed ones for series that have none.

    Computed rows are flagged ``adjusted_here`` and use the most frequent codes and labels of their series, so marts
    can apply the same filters to both kinds.
    """
    pairs = [pair for pair in dataset.series if pair != datasets.ADJUSTMENT]
    columns = [
        f"{pair.name}_{suffix}" for pair in pairs for suffix in ("code", "label")
    ]
    published = staged.filter(matches_labels(ADJUSTED_MONTHLY)).select(
        *columns,
        month_from_parts("period_year", "period_month").alias("period_month"),
        "obs_value",
    )
    unadjusted = staged.filter(col("adjustment_type_label") == datasets.UNADJUSTED)
    label_counts = unadjusted.groupBy(
        series_key(dataset.series_codes), struct(*columns).alias("names")
    ).count()
    modal_labels = label_counts.groupBy("series_key").agg(
        max_by("names", struct("count", "names")).alias("names")
    )
    adjusted = seasonally_adjust(collect_unadjusted_series(staged, dataset)).join(
        modal_labels, "series_key"
    )
    computed = adjusted.selectExpr(
        "names.*",
        "period_month",
        "try_cast(adjusted_value AS decimal(38,10)) AS obs_value",
    )
    combined = published.withColumn("adjusted_here", lit(False)).union(
        computed.withColumn("adjusted_here", lit(True))
    )
    return combined.filter("period_month IS NOT NULL AND obs_value IS NOT NULL")


def forecast(values: DataFrame, cutoff: date, horizon: int = 12) -> DataFrame:
    """Forecast ``horizon`` months of each series from its history up to ``cutoff``, alongside the ``actual`` values.

    The forecast is the last non-outlier value plus drift (from the median year-over-year change) and a seasonal term.
    The seasonal term is scaled by seasonal strength, so it is close to zero for series that are already adjusted.
    """
    origin = cutoff.year * 12 + cutoff.month - 1
    series = (
        values.filter(f"month <= {origin + horizon}")
        .groupBy(*SERIES_KEYS)
        .agg(*aliased_exprs(points=_POINTS_EXPR))
    )
    split = series.select(
        *SERIES_KEYS,
        *aliased_exprs(
            history=f"filter(points, point -> point.month <= {origin})",
            later=f"filter(points, point -> point.month > {origin})",
        ),
    )
    forecast_udf = _make_series_udf(
        partial(_forecast_levels, ahead=np.arange(origin + 1, origin + horizon + 1))
    )
    forecasts = posexplode(forecast_udf("history.month", "history.level")).alias(
        "step", "forecast"
    )
    steps = split.filter(f"size(history) >= {MIN_OBSERVATIONS}").select(
        *SERIES_KEYS, "later", forecasts
    )
    return steps.withColumn("month", col("step") + origin + 1).select(
        *SERIES_KEYS,
        month_from_index("month").alias("period_month"),
        *aliased_exprs(
            actual="try_element_at(map_from_arrays(later.month, later.obs_value), month)"
        ),
        "forecast",
    )


def _make_series_udf(
    fit: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``fit`` to the months (in ascending order) and levels of each series."""

    def fit_batch(months: pa.Array, levels: pa.Array) -> pa.Array:
        results = [
            fit(x.values.to_numpy(), y.values.to_numpy())
            for x, y in zip(months, levels)
        ]
        return pa.array(results, pa.list_(pa.float64()))

    pickle_modules_by_value(__name__)
    return arrow_udf(fit_batch, "array<double>")


def _fit_seasonal_pattern(months: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Estimate the seasonal effects for January to December, with NaN where the history is insufficient."""
    if len(months) < MIN_OBSERVATIONS:
        return np.full(12, np.nan)
    return _estimate_seasonal_effects(
        _detrend(_reindex_to_calendar(*_remove_outliers(months, levels)))
    )


def _forecast_levels(
    months: np.ndarray, levels: np.ndarray, ahead: np.ndarray
) -> np.ndarray:
    months, levels = _remove_outliers(months, levels)
    reindexed = _reindex_to_calendar(months, levels)
    detrended = _detrend(reindexed)
    effects = _estimate_seasonal_effects(detrended)
    drift = np.nan_to_num(_nanmedian(reindexed[12:] - reindexed[:-12])) / 12
    seasonal_offsets = np.nan_to_num(effects[ahead % 12] - effects[months[-1] % 12])
    return (
        levels[-1]
        + drift * (ahead - months[-1])
        + _seasonal_strength(detrended) * seasonal_offsets
    )


def _remove_outliers(
    months: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    median_step = _nanmedian(np.abs(np.diff(levels)))
    windows = np.lib.stride_tricks.sliding_window_view(
        np.r_[np.inf, np.inf, levels, np.inf, np.inf], 5
    )
    min_distance = np.abs(windows[:, [0, 1, 3, 4]] - levels[:, None]).min(axis=1)
    is_inlier = (min_distance <= OUTLIER_THRESHOLD_STEPS * median_step) | (
        median_step == 0
    )
    return months[is_inlier], levels[is_inlier]


def _reindex_to_calendar(months: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Reindex the levels to full calendar years, filling missing months with NaN."""
    first_year = months[0] // 12
    last_year = months[-1] // 12
    reindexed = np.full(12 * (last_year - first_year + 1), np.nan)
    reindexed[months - 12 * first_year] = levels
    return reindexed


def _detrend(levels: np.ndarray) -> np.ndarray:
    """Subtract the moving-average trend from calendar-indexed levels."""
    is_observed = ~np.isnan(levels)
    has_trend = (
        np.convolve(is_observed, np.ones(len(TREND_WEIGHTS)), "same")
        >= MIN_TREND_MONTHS
    )
    weights = np.where(
        has_trend, np.convolve(is_observed, TREND_WEIGHTS, "same"), np.nan
    )
    return (
        levels
        - np.convolve(np.where(is_observed, levels, 0), TREND_WEIGHTS, "same") / weights
    )


def _estimate_seasonal_effects(detrended: np.ndarray) -> np.ndarray:
    """Return the median detrended value of each calendar month, centred so that the effects sum to zero."""
    effects = np.array(
        [_nanmedian(month_values) for month_values in detrended.reshape(-1, 12).T]
    )
    return effects if np.isnan(effects).all() else effects - np.nanmean(effects)


def _seasonal_strength(detrended: np.ndarray) -> float:
    """Score the similarity between the detrended series and its 12-month lag, from 0 to 1."""
    current, lagged = detrended[12:], detrended[:-12]
    sum_of_squares = np.nansum(current**2 + lagged**2)
    return (
        max(2 * np.nansum(current * lagged) / sum_of_squares, 0)
        if sum_of_squares
        else 0
    )


def _nanmedian(values: np.ndarray) -> float:
    """Return the median of the non-NaN values, or NaN if none. ``np.nanmedian`` is 10x slower on arrays this short."""
    valid = np.sort(values[~np.isnan(values)])
    return (
        (valid[(len(valid) - 1) // 2] + valid[len(valid) // 2]) / 2
        if len(valid)
        else np.nan
    )
