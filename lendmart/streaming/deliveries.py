"""Streaming ingestion of statistics files and rate workbooks. Corrupt files are quarantined without failing the job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from lendmart.concurrency import map_concurrently, run_concurrently
from lendmart.datasets import DATASETS, Dataset
from lendmart.functions.sql import aliased_exprs
from lendmart.jobs.layers import RECEIPT_COLUMNS, STAGED_FILES
from lendmart.operators import observations, quotes, sheets
from lendmart.operators.frames import union_with_label, with_audit_timestamp
from lendmart.operators.quality import COERCION_FAILED
from lendmart.plans.inputs import Inputs
from lendmart.sources import csv_files, workbooks
from lendmart.sources.deliveries import STATISTICS, WORKBOOKS
from lendmart.sources.warehouse import Warehouse
from lendmart.streaming.runner import (
    StreamJob,
    update_running_counts,
    append_new_records,
    merge_into_table,
)

STAGED_COUNTS_TABLE = "rpt_staged_by_year"
QUARANTINED_FILES_TABLE = "rpt_malformed_files"
QUARANTINED_WORKBOOKS_TABLE = "rpt_set_aside_workbooks"


def create_statistics_job(warehouse: Warehouse, files: DataFrame) -> StreamJob:
    """Create a job that appends each file's records to its staging table and maintains running data quality counts.

    The tables may come from a batch build. Redelivered files and files already staged by that build are skipped.
    """

    def apply_batch(txn: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        _recount_if_rebuilt(txn)
        receipts_df = csv_files.with_headers(csv_files.with_digest(batch_df)).select(
            *RECEIPT_COLUMNS
        )
        new_files_df = append_new_records(
            txn, STAGED_FILES, receipts_df, "digest", batch_id
        )

        def filter_by_status(status: str) -> DataFrame:
            return batch_df.join(
                new_files_df.filter(col("status") == status), "file_id", "left_semi"
            )

        def stage_dataset(dataset: Dataset) -> tuple[Dataset, DataFrame]:
            staged_df = observations.stage_observations(
                csv_files.read_dataset(valid_files_df, dataset), dataset
            )
            return dataset, txn.append_batch(
                dataset.staged_table,
                with_audit_timestamp(staged_df, "staged_at"),
                batch_id,
            )

        valid_files_df = filter_by_status(csv_files.OK)
        appended, _ = run_concurrently(
            txn.spark,
            lambda: map_concurrently(txn.spark, stage_dataset, DATASETS),
            lambda: txn.append_batch(
                QUARANTINED_FILES_TABLE, filter_by_status(csv_files.MALFORMED), batch_id
            ),
        )
        _count(txn, dict(appended))

    _recount_if_rebuilt(warehouse)
    return StreamJob(warehouse, STAGED_COUNTS_TABLE, files, apply_batch)


def _count(warehouse: Warehouse, staged_dfs: Mapping[Dataset, DataFrame]) -> None:
    count_exprs = aliased_exprs(
        row_count="1",
        null_values="int(obs_value IS NULL)",
        coercion_failures=f"int({COERCION_FAILED})",
    )
    counts_df = union_with_label(
        {
            dataset.name: df.select("period_year", *count_exprs)
            for dataset, df in staged_dfs.items()
        },
        "dataset",
    )
    update_running_counts(
        warehouse, STAGED_COUNTS_TABLE, counts_df, ["dataset", "period_year"]
    )


def _recount_if_rebuilt(warehouse: Warehouse) -> None:
    """Recompute the running counts from the staging tables if a batch job has replaced any of them."""
    staged_datasets = [
        dataset for dataset in DATASETS if warehouse.has(dataset.staged_table)
    ]
    if not all(
        warehouse.is_appended(dataset.staged_table) for dataset in staged_datasets
    ):
        with warehouse.transaction() as txn:
            txn.retire(STAGED_COUNTS_TABLE)
            _count(
                txn,
                {
                    dataset: txn.read(dataset.staged_table)
                    for dataset in staged_datasets
                },
            )


def create_quotes_job(warehouse: Warehouse, files: DataFrame) -> StreamJob:
    """Create a job that upserts the latest quote per day and series. Blanks and older deliveries never overwrite it."""
    table = "fct_current_quotes"
    partition_col = "rate_year"

    def deduplicate_quotes(quotes_df: DataFrame) -> DataFrame:
        return quotes.get_latest_quotes(quotes_df).withColumn(
            partition_col, year("rate_date")
        )

    def apply_batch(txn: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = sheets.with_parsed_cells(workbooks.decode(batch_df))
        staged_df = txn.append_batch("stg_streamed_workbook_rows", parsed_df, batch_id)
        quotes_df = sheets.to_long(
            quotes.with_delivery_metadata(
                sheets.clean_parsed_rows(workbooks.rows(staged_df)), batch_df
            )
        )
        run_concurrently(
            txn.spark,
            lambda: merge_into_table(
                txn,
                table,
                deduplicate_quotes(quotes_df),
                deduplicate_quotes,
                partition_col,
            ),
            lambda: txn.append_batch(
                QUARANTINED_WORKBOOKS_TABLE,
                workbooks.get_unreadable_workbooks(staged_df, batch_df),
                batch_id,
            ),
        )

    return StreamJob(warehouse, table, files, apply_batch)


def stream_statistics_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage new statistics files and return the running data quality counts by dataset and year."""
    files = Inputs(spark, data_dir).delivery_stream(STATISTICS)
    return create_statistics_job(Warehouse(spark, warehouse_dir), files).catch_up()


def stream_workbook_rates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean new workbooks and return the current quote for each day and series."""
    files = Inputs(spark, data_dir).delivery_stream(WORKBOOKS)
    current_quotes_df = create_quotes_job(
        Warehouse(spark, warehouse_dir), files
    ).catch_up()
    return current_quotes_df.select("rate_date", "series", "value", "workbook_id")
