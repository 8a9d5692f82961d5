"""Ingest workbooks into staging tables and export load-ready CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendmart.concurrency import run_concurrently
from lendmart.operators import sampling, sheets
from lendmart.sources import csv_export, workbooks
from lendmart.sources.storage import checkpoint
from lendmart.sources.warehouse import Warehouse

DECODED_WORKBOOKS = "stg_workbook_rows"
UNREADABLE_WORKBOOKS = "rpt_unreadable_workbooks"
CLEAN_RATES_EXPORT = "clean_rates"
PREVIEWED_ROWS = 3


def write_cells(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Decode each workbook once, report the unreadable ones, and return the stored cells."""
    decoded = _write_rows(warehouse, files)
    warehouse.publish(
        UNREADABLE_WORKBOOKS,
        workbooks.get_unreadable_workbooks(decoded, files.drop("content")),
    )
    return workbooks.cells(decoded)


def export_clean_rates(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Export one cleaned CSV per workbook, publish summary and head/tail preview reports, and return the cleaned rows."""
    decoded = _write_rows(warehouse, files)
    clean_rows = warehouse.publish(
        "stg_clean_rates", sheets.clean_parsed_rows(workbooks.rows(decoded))
    )
    sheet_metadata = checkpoint(
        sheets.build_sheet_metadata(clean_rows, workbooks.rows(decoded))
    )  # Reused by the report and the CSV headers.
    reports = {
        UNREADABLE_WORKBOOKS: workbooks.get_unreadable_workbooks(
            decoded, files.drop("content")
        ),
        "rpt_clean_rates": sheets.summarize_sheets(sheet_metadata),
        "rpt_clean_rates_preview": sampling.head_and_tail(
            clean_rows, ["sheet_id"], ["rate_date", "row_idx"], PREVIEWED_ROWS
        ),
    }
    run_concurrently(
        warehouse.spark,
        lambda: csv_export.export_sheets(
            warehouse, CLEAN_RATES_EXPORT, sheet_metadata, clean_rows
        ),
        lambda: warehouse.publish_all(reports),
    )
    return clean_rows


def _write_rows(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    return warehouse.publish(
        DECODED_WORKBOOKS, sheets.with_parsed_cells(workbooks.decode(files))
    )
