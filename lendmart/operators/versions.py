"""Build and query SCD Type 2 history: numbered versions with validity intervals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lit, row_number

from lendmart.functions.sql import aliased_exprs
from lendmart.operators.frames import join_null_safe
from lendmart.operators.ranking import RANGE_ID_COLUMN, with_range_id


def number_versions(
    updates: DataFrame, keys: Sequence[str], tie_breaker: str, value_column: str
) -> DataFrame:
    """Keep each key's first row and those that change ``value_column``, and add ``version`` and ``valid_to``.

    Rows are ordered by ``valid_from``, nulls first, and then by ``tie_breaker``. Versions are computed within range
    partitions and then reconciled across partition boundaries, so one key may have any number of updates.
    """
    order_by = ["valid_from", tie_breaker]
    range_keys = [*keys, RANGE_ID_COLUMN]
    over_clause = (
        f"OVER (PARTITION BY {', '.join(range_keys)} ORDER BY {', '.join(order_by)})"
    )
    is_changed = expr(
        f"row_number() {over_clause} = 1 OR NOT {value_column} <=> lag({value_column}) {over_clause}"
    )
    changes = (
        with_range_id(updates, [*keys, *order_by])
        .withColumn("changed", is_changed)
        .filter("changed")
    )
    local_versions = changes.select(
        "*",
        *aliased_exprs(
            version=f"row_number() {over_clause}",
            valid_to=f"lead(valid_from) {over_clause}",
        ),
    )

    range_summaries = local_versions.groupBy(*range_keys).agg(
        *aliased_exprs(
            versions="count(*)",
            opening=f"min_by({value_column}, version)",
            closing=f"max_by({value_column}, version)",
            first_start="min(valid_from)",
            second_start="min(valid_to)",
        )
    )
    range_window = Window.partitionBy(*keys).orderBy(RANGE_ID_COLUMN)
    later_ranges_window = (
        Window.partitionBy(*keys)
        .orderBy(desc(RANGE_ID_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Drop a range's first version if it duplicates the last value of the previous range.
    is_duplicate = (row_number().over(range_window) > 1) & lag("closing").over(
        range_window
    ).eqNullSafe(col("opening"))
    boundary_adjustments = range_summaries.withColumn(
        "repeats", is_duplicate.cast("int")
    ).select(
        *range_keys,
        "repeats",
        (F.sum(expr("versions - repeats")).over(range_window) - col("versions")).alias(
            "shift"
        ),
        F.min(expr("if(repeats = 1, second_start, first_start)"))
        .over(later_ranges_window)
        .alias("next_start"),
    )
    deduplicated = join_null_safe(
        local_versions, boundary_adjustments.hint("merge"), range_keys
    ).filter("version > repeats")
    return deduplicated.select(
        *updates.columns,
        *aliased_exprs(
            version="int(version + shift)", valid_to="nvl(valid_to, next_start)"
        ),
    )


def to_timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to the ``timestamp_ntz`` type the tables use, regardless of the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def filter_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid at ``as_of``, after applying all changes made at exactly that time."""
    start = col("valid_from")
    end = col("valid_to")
    return versions.filter(
        (start.isNull() | (start <= to_timestamp_ntz_literal(as_of)))
        & (end.isNull() | (end > to_timestamp_ntz_literal(as_of)))
    )


def aggregate_at_steps(
    intervals: DataFrame,
    keys: Sequence[str],
    num_steps: int,
    aggregates: Mapping[str, str],
) -> DataFrame:
    """For each key and ``step``, aggregate the rows with ``first_step <= step < end_step`` using SQL sum, min or max.

    To avoid exploding every row to each of its steps, intervals are split into aligned blocks with power-of-two
    lengths, as in a segment tree. Rows are aggregated per block, and only the blocks are exploded into steps.
    """
    levels = intervals.selectExpr(
        "*", f"explode(sequence(0, {num_steps.bit_length()})) AS level"
    )
    block_bounds = levels.select(
        "*",
        *aliased_exprs(
            low="-shiftright(-first_step, level)", high="shiftright(end_step, level)"
        ),
    )
    boundary_blocks_expr = (
        "stack(2, low, low % 2 = 1, high - 1, high % 2 = 1) AS (block, is_unpaired)"
    )
    block_rows = (
        block_bounds.filter("low < high")
        .selectExpr("*", boundary_blocks_expr)
        .filter("is_unpaired")
    )
    blocks = block_rows.groupBy(*keys, "level", "block").agg(
        *aliased_exprs(**aggregates)
    )
    steps_expr = "explode(sequence(shiftleft(block, level), shiftleft(block + 1, level) - 1)) AS step"
    return (
        blocks.selectExpr("*", steps_expr)
        .groupBy(*keys, "step")
        .agg(*aliased_exprs(**aggregates))
    )
