"""Data quality checks for monthly statistical series.

Rows are deduplicated per series and month before being shuffled by series, so a task holds at most one value per
month of a series, however often it was loaded.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    expr,
    inline,
    lit,
    struct,
)

from lendmart import datasets
from lendmart.datasets import Dataset
from lendmart.functions.dates import month_from_index, strict_month_index
from lendmart.functions.numbers import percentage, percentage_differs
from lendmart.functions.sql import aliased_exprs
from lendmart.operators.marts import measure_aggregates
from lendmart.operators.observations import series_key

SERIES_KEYS = ["dataset", "series_key"]

# Maximum difference, in percentage points, between a published figure and the value implied by its components.
RATE_TOLERANCE = Decimal("0.1")
CHANGE_TOLERANCE = Decimal("0.25")

# Sums that could overflow a decimal are stored as a pair: the quotient (``high``) and remainder (``low``) by this base.
_PAIR_BASE = 10**14


def with_month_index(observations: DataFrame) -> DataFrame:
    """Keep monthly rows whose period is strictly a valid ``YYYY-MM``, and add its index as ``month``."""
    monthly = observations.filter("freq_code = 'M'").withColumn(
        "month", strict_month_index("time_period")
    )
    return monthly.filter("month IS NOT NULL")


def monthly_values(observations: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one ``obs_value`` per series and ``month`` index, taking the maximum of any duplicates."""
    grouped = with_month_index(observations).groupBy(*series_columns(dataset), "month")
    return grouped.agg(*aliased_exprs(obs_value="max(obs_value)")).filter(
        "obs_value IS NOT NULL"
    )


def series_columns(dataset: Dataset) -> list[Column]:
    """Return the ``SERIES_KEYS`` column expressions for a dataset's staged rows."""
    return [lit(dataset.name).alias("dataset"), series_key(dataset.series_codes)]


def coverage(observations: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each series' date range, gaps and latest value. A task shuffles only one set of months per series."""
    aggregates = aliased_exprs(
        months="sort_array(collect_set(if(obs_value IS NULL, NULL, month)))",
        latest="max(struct(obs_value IS NOT NULL, month, obs_value))",
    )
    series = (
        with_month_index(observations)
        .groupBy(*series_columns(dataset))
        .agg(*aggregates)
        .filter("size(months) > 0")
    )
    with_gaps = series.selectExpr(
        "*",
        "transform(months, (month, at) -> month - get(months, at - 1) - 1) AS holes",
    )
    return with_gaps.select(
        *SERIES_KEYS,
        month_from_index(array_min("months")).alias("first_month"),
        month_from_index(array_max("months")).alias("last_month"),
        *aliased_exprs(
            months_present="size(months)",
            months_missing="array_max(months) - array_min(months) + 1 - size(months)",
            gaps="size(filter(holes, hole -> hole > 0))",
            longest_gap="coalesce(array_max(holes), 0)",
            latest_value="latest.obs_value",
        ),
    )


def find_outliers(
    values: DataFrame,
    window_radius: int = 6,
    min_values: int = 7,
    mad_threshold: int = 10,
) -> DataFrame:
    """Return values more than ``mad_threshold`` median absolute deviations (MADs) from the rolling median.

    The window extends ``window_radius`` months on each side. A cheap double-precision prefilter removes most values;
    the remaining candidates are checked with exact arithmetic, regardless of magnitude.
    """
    window_spec = f"PARTITION BY {', '.join(SERIES_KEYS)} ORDER BY month"
    over_clause = f"OVER ({window_spec} RANGE BETWEEN {window_radius} PRECEDING AND {window_radius} FOLLOWING)"
    points = values.selectExpr(
        *SERIES_KEYS,
        "month",
        "struct(double(obs_value) AS rough, obs_value AS exact) AS point",
    )
    windowed = points.selectExpr(
        "*", f"collect_list(point) {over_clause} AS neighbours"
    )
    candidates = _filter_outlier_candidates(
        windowed.filter(f"size(neighbours) >= {min_values}"),
        window_radius,
        mad_threshold,
    )

    # Scale the median and deviations to avoid division and keep the arithmetic exact.
    pairs = _with_sorted_array(
        candidates,
        f"transform(neighbours.exact, x -> {_decimal_to_pair_sql('x')})",
        "ordered",
    )
    with_median = _with_computed_columns(
        pairs,
        own=_decimal_to_pair_sql("point.exact"),
        median_x2=_pair_median_x2_sql("ordered"),
    )
    deviations = _with_sorted_array(
        with_median, f"transform(ordered, x -> {_pair_deviation_x2_sql('x')})", "gaps"
    )
    with_mad = _with_computed_columns(
        deviations,
        spread_x4=_pair_median_x2_sql("gaps"),
        distance_x2=_pair_deviation_x2_sql("own"),
    )
    exceeds_threshold = f"{_pair_weighted_sum_sql({'distance_x2': 2})} > {_pair_weighted_sum_sql({'spread_x4': mad_threshold})}"
    outliers = with_mad.filter(
        f"spread_x4.high + spread_x4.low > 0 AND {exceeds_threshold}"
    )
    return _with_sorted_array(
        outliers.drop("ordered"), "neighbours.rough", "ordered"
    ).select(
        *SERIES_KEYS,
        month_from_index("month").alias("period_month"),
        *aliased_exprs(
            obs_value="point.exact",
            local_median=f"{_median_x2_sql('ordered')} / 2",
            local_spread=f"(double(spread_x4.high) * {_PAIR_BASE} + double(spread_x4.low)) / 4",
        ),
    )


def _filter_outlier_candidates(
    windowed: DataFrame, window_radius: int, mad_threshold: int
) -> DataFrame:
    """Discard clear non-outliers without computing the MAD, using a tolerance well above any rounding error.

    Half of a window's values lie within one MAD of its median, so the narrowest half spans at most two MADs.
    """
    widths = [
        f"get(ordered, {i} + shiftright(size(ordered) - 1, 1)) - get(ordered, {i})"
        for i in range(window_radius + 1)
    ]
    min_width = f"least({', '.join(widths)})"
    median_x2 = _median_x2_sql("ordered")
    tolerance = f"1e-9 * (abs({median_x2}) + abs(point.rough))"
    sorted_windows = _with_sorted_array(windowed, "neighbours.rough", "ordered")
    return sorted_windows.filter(
        f"abs(2 * point.rough - {median_x2}) + {tolerance} > {mad_threshold} * {min_width}"
    ).drop("ordered")


def _normalized_pair_sql(high: str, low: str) -> str:
    """Build SQL for a pair with ``low`` overflow carried into ``high``, so that pairs compare in numeric order."""
    remainder = f"CAST(pmod({low}, {_PAIR_BASE}) AS decimal(24,10))"
    return f"struct({high} + ({low} - {remainder}) div {_PAIR_BASE} AS high, {remainder} AS low)"


def _decimal_to_pair_sql(decimal: str) -> str:
    return _normalized_pair_sql(
        f"{decimal} div {_PAIR_BASE}", f"{decimal} % {_PAIR_BASE}"
    )


def _pair_weighted_sum_sql(weights: dict[str, int]) -> str:
    return _normalized_pair_sql(
        *(
            " + ".join(f"{weight} * {pair}.{part}" for pair, weight in weights.items())
            for part in ("high", "low")
        )
    )


def _pair_median_x2_sql(sorted_array: str) -> str:
    return _pair_weighted_sum_sql(
        {
            f"{sorted_array}[shiftright(size({sorted_array}) - {offset}, 1)]": 1
            for offset in (0, 1)
        }
    )


def _pair_deviation_x2_sql(pair: str) -> str:
    return f"greatest({_pair_weighted_sum_sql({pair: 2, 'median_x2': -1})}, {_pair_weighted_sum_sql({pair: -2, 'median_x2': 1})})"


def _with_sorted_array(df: DataFrame, array_expr: str, name: str) -> DataFrame:
    return _with_computed_columns(df, **{name: f"sort_array({array_expr})"})


def _with_computed_columns(df: DataFrame, **exprs: str) -> DataFrame:
    # A generator is evaluated once per row, whereas a later filter would inline a plain column's expression at each use.
    return df.select("*", inline(array(struct(*aliased_exprs(**exprs)))))


def _median_x2_sql(sorted_array: str) -> str:
    return f"({sorted_array}[shiftright(size({sorted_array}) - 1, 1)] + {sorted_array}[shiftright(size({sorted_array}), 1)])"


def find_unemployment_rate_mismatches(labour: DataFrame) -> DataFrame:
    """Return periods whose published unemployment rate differs from the rate implied by their person counts."""
    keys = [
        "region_code",
        "sex_code",
        "age_code",
        "adjustment_type_code",
        "freq_code",
        "time_period",
    ]
    measures = {
        "published_rate": datasets.UNEMPLOYMENT_RATE,
        "employed": datasets.EMPLOYED_PERSONS,
        "labour_force": datasets.LABOUR_FORCE_PERSONS,
    }
    pivoted = _pivot_max_measures(labour, keys, measures).filter("labour_force > 0")
    operands = ("labour_force", "employed", "labour_force")
    mismatches = pivoted.filter(
        percentage_differs("published_rate", *operands, by=RATE_TOLERANCE)
    )
    return mismatches.withColumn("implied_rate", percentage(*operands))


def find_turnover_change_mismatches(turnover: DataFrame) -> DataFrame:
    """Return months whose published change differs from the index change since the previous calendar month."""
    keys = [
        "region_code",
        "industry_code",
        "price_adjustment_code",
        "adjustment_type_code",
    ]
    measures = {
        "level": datasets.TURNOVER_INDEX,
        "published_change": datasets.TURNOVER_CHANGE,
    }
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY month)"
    pivoted = _pivot_max_measures(
        with_month_index(turnover), [*keys, "month"], measures
    ).withColumn(
        "previous",
        expr(
            f"if(lag(month) {over_clause} = month - 1, lag(level) {over_clause}, NULL)"
        ),
    )
    operands = ("level", "previous", "previous")
    mismatches = pivoted.filter("previous > 0").filter(
        percentage_differs("published_change", *operands, by=CHANGE_TOLERANCE)
    )
    return mismatches.select(
        *keys,
        month_from_index("month").alias("period_month"),
        "published_change",
        percentage(*operands).alias("implied_change"),
    )


def _pivot_max_measures(
    observations: DataFrame, keys: list[str], measures: dict[str, str]
) -> DataFrame:
    filtered = observations.filter(col("measure_label").isin(*measures.values()))
    return filtered.groupBy(*keys).agg(*measure_aggregates(measures, F.max))
