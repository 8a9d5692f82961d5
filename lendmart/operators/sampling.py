"""Samples and previews for manual inspection.

Sampling selects the rows with the lowest seeded hash of their key. Every key is equally likely, and the result does
not depend on row order or partitioning. Each task keeps only its local top N rows, avoiding a large sort or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    lit,
    row_number,
    xxhash64,
)

from lendmart.operators.frames import union_with_label

DEFAULT_SEED = 42


def sample_without_replacement(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` rows without replacement, or all rows if there are fewer. ``key`` must be unique."""
    return df.orderBy(xxhash64(lit(seed), key), key).limit(size)


def sample_wide_table(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the same rows as ``sample_without_replacement``, optimized for a wide table with a non-null key.

    Only the key column is read in full. The sampled keys are then pushed down as a filter so the scan can skip data.
    """
    sampled_keys = [
        row[key]
        for row in sample_without_replacement(df.select(key), key, size, seed).collect()
    ]
    return df.filter(col(key).isin(sampled_keys))


def sample_distinct(
    df: DataFrame, column: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` distinct values regardless of their frequency. Null counts as a value."""
    return sample_without_replacement(df.select(column).distinct(), column, size, seed)


def first_rows(df: DataFrame, order_by: Sequence[str], size: int) -> DataFrame:
    """Return the first ``size`` rows in ascending order, nulls last."""
    return df.orderBy(*map(asc_nulls_last, order_by)).limit(size)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], size: int
) -> DataFrame:
    """Return the top ``size`` rows of each group, numbered from 1 in ``position``.

    Spark also applies the limit before the shuffle, so a large group shuffles at most ``size`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= size)


def head_and_tail(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], size: int
) -> DataFrame:
    """Return each group's ``first`` and ``last`` rows, labelled in ``edge``; ``position`` counts from that end."""
    sort_fns = {"first": asc_nulls_last, "last": desc_nulls_first}
    return union_with_label(
        {
            edge: top_per_group(df, keys, [*map(sort_fn, order_by)], size)
            for edge, sort_fn in sort_fns.items()
        },
        "edge",
    )
