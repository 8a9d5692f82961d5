"""Write streams to the warehouse with exactly-once semantics across failures and restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.streaming import StreamingQuery

from lendmart.functions.sql import aliased_exprs
from lendmart.operators.frames import collect_distinct_values
from lendmart.sources.storage import checkpoint
from lendmart.sources.warehouse import Warehouse

MAX_BROADCAST_KEYS = 1_000_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Sentinel ID for the empty batch that creates a stream's tables when no data has arrived yet.
_NO_BATCH_ID = -2


@dataclass(frozen=True)
class StreamJob:
    """A stream and the handler that applies each micro-batch to ``table`` and any other tables in one transaction.

    A batch's writes are committed atomically with its ID, so a replayed batch is detected and skipped.
    """

    warehouse: Warehouse
    table: str
    stream: DataFrame
    apply_batch: Callable[[Warehouse, DataFrame, int], object]
    output_mode: str = "append"
    state_partitions: int | None = None

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the job with a trigger such as ``processingTime="5 minutes"``."""
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_once)
            .option(
                "checkpointLocation", f"{self.warehouse.root}/_streams/{self.table}"
            )
            .trigger(**trigger)
        )
        if self.state_partitions is None:
            return writer.start()
        # A query reads its state partition count from the session config at startup.
        conf = self.warehouse.spark.conf
        original_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
        conf.set(_SHUFFLE_PARTITIONS_KEY, self.state_partitions)
        try:
            return writer.start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table."""
        self.start(availableNow=True).awaitTermination()
        if not self.warehouse.has(self.table):
            self._apply_once(
                self.warehouse.spark.createDataFrame([], self.stream.schema),
                _NO_BATCH_ID,
            )
        return self.warehouse.read(self.table)

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        # Complete mode replaces the table, so replays are idempotent, and Spark must compute the batch to save state.
        if (
            self.warehouse.last_batch(self.table) != batch_id
            or self.output_mode == "complete"
        ):
            with self.warehouse.transaction() as txn:
                self.apply_batch(txn, batch_df, batch_id)
                txn.record_batch(self.table, batch_id)


def append_new_records(
    warehouse: Warehouse, table: str, rows: DataFrame, key: str, batch_id: int
) -> DataFrame:
    """Append and return the rows selected by ``get_new_records``. Compaction sorts the history by ``key``."""
    new_df = get_new_records(warehouse, table, rows, key)
    return warehouse.append_batch(
        table, new_df, batch_id, merge=lambda history_df: history_df.orderBy(key)
    )


def get_new_records(
    warehouse: Warehouse, table: str, rows: DataFrame, key: str
) -> DataFrame:
    """Deduplicate ``rows`` by ``key`` and exclude keys that already exist in the table.

    Reads only the table's key column, restricted to the batch's key range. Typical batches use broadcast joins; the
    existing data is shuffled only for very large batches.
    """
    new_df = rows.dropDuplicates([key])
    if warehouse.has(table):
        row_count, min_key, max_key = rows.agg(
            count("*"), F.min(key), F.max(key)
        ).first()
        existing_df = warehouse.read(table).filter(col(key).between(min_key, max_key))
        if row_count <= MAX_BROADCAST_KEYS:
            existing_df = broadcast(
                existing_df.join(broadcast(rows.select(key)), key, "left_semi").select(
                    key
                )
            )
        new_df = new_df.join(existing_df, key, "left_anti").select(*rows.columns)
    return new_df


def merge_into_table(
    warehouse: Warehouse,
    table: str,
    updates_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    partition_by: str | None = None,
) -> None:
    """Upsert a batch result into a table whose size is bounded by its date range, rewriting only affected partitions.

    ``combine`` reduces the existing rows and ``updates_df``, which share a schema, to one row per key.
    """

    def rebalance(rows: DataFrame) -> DataFrame:
        """Cluster by partition to avoid a small file per task in every partition. Large partitions are still split."""
        return rows.hint("rebalance", partition_by) if partition_by else rows

    if not warehouse.has(table):
        warehouse.publish(table, rebalance(updates_df), partition_by)
    elif not partition_by:
        warehouse.publish(table, combine(warehouse.read(table).unionByName(updates_df)))
    else:
        updates_df = checkpoint(updates_df)
        affected_partitions = collect_distinct_values(updates_df, partition_by)
        merged_df = combine(
            warehouse.read(table, affected_partitions).unionByName(updates_df)
        )
        warehouse.replace_partitions(table, rebalance(merged_df), affected_partitions)


def update_running_counts(
    warehouse: Warehouse, table: str, counts: DataFrame, group_keys: Sequence[str]
) -> None:
    """Add a batch's counts to a table of running totals."""
    sum_exprs = {
        column: f"coalesce(sum({column}), 0)"
        for column in counts.columns
        if column not in group_keys
    }

    def sum_counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*group_keys).agg(*aliased_exprs(**sum_exprs))

    merge_into_table(warehouse, table, sum_counts(counts), sum_counts)
