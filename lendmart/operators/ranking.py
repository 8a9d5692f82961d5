"""Exact global ranking and running totals for tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from lendmart.sources.storage import checkpoint

RANGE_ID_COLUMN = "_range"


def with_range_id(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows and add a range ID. Ranges are roughly equal in size, at most one per shuffle partition."""
    # Range boundaries are sampled, so checkpoint to keep them stable across multiple reads.
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_ID_COLUMN, spark_partition_id()
        )
    )


def with_exclusive_running_total(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add ``total_before``, the sum of ``weight`` over all preceding rows. ``order_by`` must have no ties.

    Each range is summed independently, and only the per-range totals are shuffled to a single partition.
    """

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    partitioned = with_range_id(df, order_by)
    totals = partitioned.groupBy(RANGE_ID_COLUMN).agg(F.sum(weight).alias("_total"))
    offsets = totals.select(
        RANGE_ID_COLUMN,
        sum_preceding(col("_total"), Window.orderBy(RANGE_ID_COLUMN)).alias("_offset"),
    )
    local_sums = partitioned.withColumn(
        "total_before",
        sum_preceding(weight, Window.partitionBy(RANGE_ID_COLUMN).orderBy(*order_by)),
    )
    global_sums = local_sums.join(broadcast(offsets), RANGE_ID_COLUMN).withColumn(
        "total_before", expr("total_before + _offset")
    )
    return global_sums.drop(RANGE_ID_COLUMN, "_offset")
