"""Skew-safe joins and aggregations that avoid sending a large group to a single task.

A window or a plain join puts all rows of a key in one partition. Here rows are salted, each group's summary is
replicated to only the salt buckets that the group occupies, and the two are joined on group key and salt. A small
group needs one copy, while a skewed group is spread over up to ``NUM_SALT_BUCKETS`` tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, collect_set, explode_outer, xxhash64

NUM_SALT_BUCKETS = 1024
SALT_COLUMN = "_stripe"
# Lookup tables have a few fixed-width columns, so this many entries take tens of megabytes.
MAX_BROADCAST_ENTRIES = 1_000_000
# Sorting or hashing this many narrow rows takes a few hundred megabytes.
ROWS_PER_TASK = 400_000

_NUM_KEY_BUCKETS = 4096


def with_salt(df: DataFrame, salt_by: Column | str) -> DataFrame:
    """Add a salt by hashing a value that varies within a group. The salt is deterministic across task retries."""
    return df.withColumn(
        SALT_COLUMN, xxhash64(salt_by).bitwiseAND(NUM_SALT_BUCKETS - 1)
    )


def summarize_groups(
    salted: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per group, collecting the salt values that occur in it."""
    return salted.groupBy(*keys).agg(
        *aggregates, collect_set(SALT_COLUMN).alias(SALT_COLUMN)
    )


def join_summaries(
    salted: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to its group's summary. Rows with a null join key are dropped."""
    replicated = summaries.withColumn(SALT_COLUMN, explode_outer(SALT_COLUMN))
    # Force a sort-merge join: both sides grow with the data, but Spark would broadcast one based on compressed size.
    return salted.join(replicated.hint("merge"), [*keys, SALT_COLUMN]).drop(SALT_COLUMN)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: Column | str, *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row: a skew-safe ``aggregate.over(Window.partitionBy(*keys))`` for non-null keys."""
    salted = with_salt(df, salt_by)
    return join_summaries(salted, summarize_groups(salted, keys, *aggregates), keys)


def reduce_groups(
    df: DataFrame, keys: Sequence[str], aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``aggregate_fn(df)``, which must aggregate by ``keys``, in tasks of about ``ROWS_PER_TASK`` rows.

    When most groups have one row, a task holds its entire input in memory, and Spark, which sizes partitions by
    compressed bytes, gives it millions of rows. Rows are therefore first counted by key hash, at the cost of an extra
    scan of ``df``. Keys in skewed buckets skip the repartition and are partially aggregated map-side instead, so
    that a hot key is not sent to a single task.
    """
    bucket = xxhash64(*keys).bitwiseAND(_NUM_KEY_BUCKETS - 1)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, -(-total_rows // ROWS_PER_TASK)
    )
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > total_rows / _NUM_KEY_BUCKETS + ROWS_PER_TASK
    ]
    if not skewed_buckets:
        return aggregate_fn(df.repartition(num_partitions, *keys))
    is_skewed = bucket.isin(skewed_buckets)
    return aggregate_fn(
        df.filter(~is_skewed).repartition(num_partitions, *keys)
    ).unionByName(aggregate_fn(df.filter(is_skewed)))


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    entries: int,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join a lookup table with unique keys, using a broadcast join if ``entries`` is small and a salted join if not."""
    if entries <= MAX_BROADCAST_ENTRIES:
        return rows.join(broadcast(table), list(keys), how)
    salted = with_salt(rows, salt_by)
    replicated = (
        salted.select(*keys, SALT_COLUMN)
        .distinct()
        .join(table.hint("merge"), list(keys))
    )
    return salted.join(replicated.hint("merge"), [*keys, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )
