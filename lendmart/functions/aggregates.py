"""Aggregates that return null for degenerate groups instead of failing or returning floating-point noise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    covar_pop,
    stddev_pop,
    try_avg,
    try_divide,
    when,
)

from lendmart.functions.columns import column_function


@column_function
def mean(value: Column) -> Column:
    """Return the mean of a decimal column as a double.

    Summing in decimal makes the result independent of row order and exact for constant input. Falls back to double
    arithmetic only if the sum overflows.
    """
    return coalesce(try_avg(value).cast("double"), avg(value.cast("double")))


@column_function
def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of complete pairs, or null if either column is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
