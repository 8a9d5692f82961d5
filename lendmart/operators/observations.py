"""Transform raw string records into typed observations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lendmart.datasets import STATUS, Dataset, CodeLabelPair
from lendmart.functions.dates import period_month, period_year
from lendmart.functions.numbers import to_decimal
from lendmart.functions.sql import quote_identifier, literal


def stage_observations(
    raw: DataFrame, dataset: Dataset, carry: Iterable[str] = ()
) -> DataFrame:
    """Rename the code and label pairs, parse the period and cast the value, keeping all rows and the raw value.

    The ``carry`` columns, such as a record's source file, are passed through as the leading columns.
    """
    renames = {
        "structure_id": "dataflow_id",
        "structure_name": "dataflow_name",
        "obs_value": "obs_value_raw",
    }
    for pair in (*dataset.series, *dataset.units, STATUS, *dataset.trailing):
        renames |= {pair.code: f"{pair.name}_code", pair.label: f"{pair.name}_label"}
    typed = raw.withColumnsRenamed(renames).withColumns(
        {
            "period_year": period_year(
                "freq_code", "time_period", annual_only=dataset.annual
            ),
            "period_month": period_month("freq_code", "time_period"),
            "obs_value": to_decimal("obs_value_raw"),
        }
    )
    return typed.selectExpr(*carry, *staged_columns(dataset))


def staged_columns(dataset: Dataset) -> list[str]:
    return [
        *("dataflow_id", "dataflow_name"),
        *_pair_columns(dataset.series),
        *("time_period", "period_year", "period_month", "obs_value_raw", "obs_value"),
        *_pair_columns((*dataset.units, STATUS)),
        "obs_comment",
        *_pair_columns(dataset.trailing),
    ]


def to_dimension(staged: DataFrame, dataset: Dataset) -> DataFrame:
    """Build the dimension table from non-null observations, dropping the dataflow, status and comment columns."""
    return staged.filter("obs_value IS NOT NULL").selectExpr(
        *_pair_columns(dataset.series),
        *("time_period", "period_year", "period_month", "obs_value"),
        *_pair_columns((*dataset.units, *dataset.trailing)),
    )


def matches_labels(labels: Mapping[str, str]) -> Column:
    """Return a predicate that each column in ``labels`` equals its value. Matching is case- and whitespace-sensitive."""
    return expr(
        " AND ".join(
            f"{quote_identifier(column)} = {literal(value)}"
            for column, value in labels.items()
        )
    )


def filter_series(observations: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Filter observations to the series matching the given labels and codes."""
    return observations.filter(matches_labels(labels))


def series_key(code_columns: Iterable[str]) -> Column:
    """Build a series key by concatenating the code columns with ``|``, treating nulls as empty strings."""
    parts = ", ".join(f"coalesce({column}, '')" for column in code_columns)
    return expr(f"concat_ws('|', {parts}) AS series_key")


def _pair_columns(pairs: Iterable[CodeLabelPair]) -> list[str]:
    return [f"{pair.name}_{suffix}" for pair in pairs for suffix in ("code", "label")]
