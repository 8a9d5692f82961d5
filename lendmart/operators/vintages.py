"""Build the macro mart directly from delivered records, both current and as of each earlier delivery.

Each observation uses the records from the latest file that contains it, even if they have null values or different
labels. Records are first pre-aggregated per file and observation into one *contribution* of counts, sums and maxima.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, isnotnull, lit, max_by, struct

from lendmart.datasets import BUSINESS_TURNOVER, LABOUR_FORCE, Dataset
from lendmart.functions.dates import month_from_parts
from lendmart.functions.sql import literal, aliased_exprs
from lendmart.operators import marts, observations, versions
from lendmart.operators.frames import union_all
from lendmart.operators.ranking import with_exclusive_running_total
from lendmart.operators.revisions import DELIVERY_ORDER
from lendmart.operators.skew import join_lookup
from lendmart.sources.storage import checkpoint

_INDICATOR_SPECS = {
    BUSINESS_TURNOVER: (marts.NATIONAL_TURNOVER, marts.TURNOVER_INDICATORS),
    LABOUR_FORCE: (marts.NATIONAL_LABOUR, marts.LABOUR_INDICATORS),
}
# For means, the quotients and remainders by this base are summed separately so that neither sum can overflow.
_SPLIT_BASE = 10**14
_MEAN_PARTS = {
    "count": "1L",
    "high": f"CAST(obs_value div {_SPLIT_BASE} AS decimal(15,0))",
    "low": f"obs_value % {_SPLIT_BASE}",
}
_MERGE_AGGREGATES = {
    "selected": "sum(selected)",
    **{
        f"{name}_{part}": f"sum({name}_{part})"
        for name in marts.TURNOVER_INDICATORS
        for part in _MEAN_PARTS
    },
    **{name: f"max({name})" for name in marts.LABOUR_INDICATORS},
}


def current_macro_mart(records_by_dataset: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Build the current mart, one row per month, from staged turnover and labour records with delivery columns."""
    latest_contribution = max_by(
        struct(*_MERGE_AGGREGATES), struct(*DELIVERY_ORDER)
    ).alias("newest")
    current = (
        _aggregate_contributions(records_by_dataset)
        .groupBy("observation", "period_month")
        .agg(latest_contribution)
    )
    monthly_totals = (
        current.select("period_month", "newest.*")
        .groupBy("period_month")
        .agg(*aliased_exprs(**_MERGE_AGGREGATES))
    )
    return _finalize_indicators(monthly_totals, "period_month")


def macro_mart_history(
    records_by_dataset: Mapping[Dataset, DataFrame], deliveries: DataFrame
) -> DataFrame:
    """Build a mart snapshot ``as_of`` each ``delivered_at`` in ``deliveries``, which must include every source file."""
    delivery_times = with_exclusive_running_total(
        deliveries.selectExpr("delivered_at AS as_of").distinct(), ["as_of"], lit(1)
    )
    steps = checkpoint(delivery_times.withColumnRenamed("total_before", "step"))
    num_steps = steps.count()

    contributions = _aggregate_contributions(records_by_dataset).withColumnRenamed(
        "delivered_at", "valid_from"
    )
    intervals = versions.number_versions(
        contributions, ["observation"], "file_id", "file_id"
    ).filter("selected > 0")
    for time_column, step_column in (
        ("valid_from", "first_step"),
        ("valid_to", "end_step"),
    ):
        intervals = join_lookup(
            intervals,
            steps.toDF(time_column, step_column),
            num_steps,
            [time_column],
            "observation",
        )
    totals = versions.aggregate_at_steps(
        intervals.fillna(num_steps, "end_step"),
        ["period_month"],
        num_steps,
        _MERGE_AGGREGATES,
    )
    return _finalize_indicators(totals.join(steps, "step"), "as_of", "period_month")


def _aggregate_contributions(
    records_by_dataset: Mapping[Dataset, DataFrame],
) -> DataFrame:
    def select_measures(dataset: Dataset) -> DataFrame:
        labels, indicators = _INDICATOR_SPECS[dataset]
        is_mean = dataset == BUSINESS_TURNOVER
        parts = (
            {f"_{part}": sql for part, sql in _MEAN_PARTS.items()}
            if is_mean
            else {"": "obs_value"}
        )
        measures = {
            name
            + suffix: f"if(is_selected AND measure_label = {literal(label)}, {value}, NULL)"
            for name, label in indicators.items()
            for suffix, value in parts.items()
        }
        monthly = records_by_dataset[dataset].filter("freq_code = 'M'")
        return monthly.withColumn(
            "is_selected", observations.matches_labels(labels) & isnotnull("obs_value")
        ).select(
            array(lit(dataset.name), *dataset.series_codes, "time_period").alias(
                "observation"
            ),
            month_from_parts("period_year", "period_month").alias("period_month"),
            *DELIVERY_ORDER,
            *aliased_exprs(selected="int(is_selected)", **measures),
        )

    records = union_all(map(select_measures, _INDICATOR_SPECS))
    return records.groupBy("observation", "period_month", *DELIVERY_ORDER).agg(
        *aliased_exprs(**_MERGE_AGGREGATES)
    )


def _finalize_indicators(totals: DataFrame, *keys: str) -> DataFrame:
    def build_mean_sql(name: str) -> str:
        return f"(double({name}_high) * {_SPLIT_BASE} + double({name}_low)) / {name}_count AS {name}"

    valid_totals = totals.filter("selected > 0 AND period_month IS NOT NULL")
    return valid_totals.selectExpr(
        *keys, *map(build_mean_sql, marts.TURNOVER_INDICATORS), *marts.LABOUR_INDICATORS
    )
