"""Handle revisions to published statistics: detect conflicts, resolve current values and build version history.

An observation is keyed by dataset, series and period. Every operator aggregates duplicates first, so an observation
may be repeated any number of times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendmart.functions.numbers import to_decimal
from lendmart.functions.sql import aliased_exprs
from lendmart.operators.observations import series_key
from lendmart.operators.skew import reduce_groups
from lendmart.operators.versions import number_versions

OBSERVATION_KEYS = ["dataset", "series_key", "time_period"]
DELIVERY_ORDER = ["delivered_at", "file_id"]
REVISED_STATUS = "r"
# Raw columns needed, in addition to the series codes, to read an observation's value from a record.
VALUE_COLUMNS = ["time_period", "obs_status", "obs_value"]


def to_keyed_values(records: DataFrame, series_codes: Sequence[str]) -> DataFrame:
    """Convert raw records with a ``dataset`` column to keyed values. Delivery columns are null without a source file."""
    if "file_id" not in records.columns:
        records = records.selectExpr(
            "*",
            "CAST(NULL AS timestamp_ntz) AS delivered_at",
            "bigint(NULL) AS file_id",
        )
    is_revised = expr(f"obs_status <=> '{REVISED_STATUS}' AS revised")
    value = to_decimal("obs_value").alias("obs_value")
    return records.select(
        "dataset",
        series_key(series_codes),
        "time_period",
        *DELIVERY_ORDER,
        is_revised,
        value,
    )


def find_conflicts(values: DataFrame) -> DataFrame:
    """Return observations with two or more distinct values, which a mart would silently aggregate together."""
    value_stats = aliased_exprs(
        row_count="sum(copies)",
        distinct_values="count(obs_value)",
        min_value="min(obs_value)",
        max_value="max(obs_value)",
    )

    def summarize_values(df: DataFrame) -> DataFrame:
        value_counts = df.groupBy(*OBSERVATION_KEYS, "obs_value").agg(
            *aliased_exprs(copies="count(obs_value)")
        )
        return value_counts.groupBy(*OBSERVATION_KEYS).agg(*value_stats)

    return reduce_groups(values, OBSERVATION_KEYS, summarize_values).filter(
        "distinct_values > 1"
    )


def get_current_values(values: DataFrame) -> DataFrame:
    """Return one row per observation, preferring the latest delivery, then revised records, then the largest value.

    The result has the same schema as the input, so merging it with later values is order-independent and idempotent.
    """
    precedence = ", ".join([*DELIVERY_ORDER, "revised", "obs_value"])
    aggregates = aliased_exprs(best=f"max(struct({precedence}))")
    current = reduce_groups(
        values,
        OBSERVATION_KEYS,
        lambda df: df.groupBy(*OBSERVATION_KEYS).agg(*aggregates),
    )
    return current.select(*OBSERVATION_KEYS, "best.*")


def history(values: DataFrame) -> DataFrame:
    """Return one row per observation and ``version``. Each delivery that changes the value starts a new version."""
    per_delivery = values.groupBy(*OBSERVATION_KEYS, *DELIVERY_ORDER).agg(
        *aliased_exprs(obs_value="max(obs_value)")
    )
    updates = per_delivery.withColumnRenamed("delivered_at", "valid_from")
    versioned = number_versions(updates, OBSERVATION_KEYS, "file_id", "obs_value")
    return versioned.select(
        *OBSERVATION_KEYS, "version", "obs_value", "file_id", "valid_from", "valid_to"
    )
