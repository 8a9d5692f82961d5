"""Queries on exchange-rate reports, read from workbook files or from already decoded cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendmart.jobs import layers, workbooks
from lendmart.operators import fx, marts, quotes, sampling, sheets
from lendmart.operators.frames import drop_audit_columns
from lendmart.plans.inputs import Inputs
from lendmart.sources import csv_export
from lendmart.sources.warehouse import Warehouse


def workbook_scan(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Decode the first sheet of each workbook into typed cells with their positions, and report unreadable files."""
    cells = workbooks.write_cells(
        Warehouse(spark, warehouse_dir), Inputs(spark, data_dir).workbooks()
    )
    return cells.withColumnRenamed("sheet_id", "workbook_id")


def clean_rate_workbooks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one load-ready CSV per workbook and return the exported data in long format."""
    exported = workbooks.export_clean_rates(
        Warehouse(spark, warehouse_dir), Inputs(spark, data_dir).workbooks()
    )
    return sheets.to_long(exported.drop("row_idx")).withColumnRenamed(
        "sheet_id", "workbook_id"
    )


def workbooks_to_portfolio(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the daily USD rates with the latest workbook quotes and rebuild the portfolio mart from them."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = Inputs(spark, data_dir)
    files = inputs.workbooks()
    usd_quotes = quotes.with_delivery_metadata(
        sheets.usd_quotes(workbooks.write_cells(warehouse, files)), files
    )
    daily_rates = warehouse.publish(
        "stg_workbook_rates", quotes.usd_rates(usd_quotes, quotes.WORKBOOK_ORDER)
    )
    mart = marts.portfolio_mart(inputs.loans(), fx.monthly_rates(daily_rates))
    return drop_audit_columns(layers.write_mart(warehouse, layers.PORTFOLIO_MART, mart))


def sheet_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sheet's header row and report whether it was explicitly marked or assumed."""
    return sheets.locate_headers(Inputs(spark, data_dir).sheet_cells())


def sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each sheet's column names from its header row."""
    return sheets.name_columns(Inputs(spark, data_dir).sheet_cells())


def unmapped_sheet_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sheets containing each series that has no column in the daily rate table."""
    return sheets.find_unmapped_series(Inputs(spark, data_dir).sheet_cells())


def sheet_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each distinct first-column value parses as a date, with the rows that contain it."""
    return sheets.date_parsing_report(Inputs(spark, data_dir).sheet_cells())


def sheet_data_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the rows below each header, separating dated rows from metadata and footnotes."""
    return sheets.classify_rows(Inputs(spark, data_dir).sheet_cells())


def sheet_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote cell's raw text and its parsed numeric value, if any."""
    return sheets.coerce_values(Inputs(spark, data_dir).sheet_cells())


def sheet_kept_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series in each sheet that have at least one numeric value."""
    return sheets.find_numeric_series(Inputs(spark, data_dir).sheet_cells())


def sheet_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all sheets into dated numeric quotes without imputing missing values."""
    return sheets.clean_sheets(Inputs(spark, data_dir).sheet_cells())


def sheet_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape the cleaned sheets to the wide schema of the daily rate table."""
    return sheets.to_wide(Inputs(spark, data_dir).sheet_cells())


def sheet_qa_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each cleaned sheet's size, columns and date range."""
    cells = Inputs(spark, data_dir).sheet_cells()
    return sheets.summarize_sheets(
        sheets.build_sheet_metadata(sheets.clean_rows(cells), cells)
    )


def sheet_head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the USD quotes for each sheet's three earliest and three latest days."""
    usd_quotes = sheets.usd_quotes(Inputs(spark, data_dir).sheet_cells())
    return sampling.head_and_tail(
        usd_quotes, ["sheet_id"], ["rate_date", "row_idx"], workbooks.PREVIEWED_ROWS
    )


def export_wide_rates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export all cleaned sheets as one CSV dataset with the rate table's schema, and return the exported rows."""
    wide_rates = sheet_to_wide(spark, data_dir)
    folder = csv_export.export_table(
        Warehouse(spark, warehouse_dir), "wide_rates", wide_rates
    )
    return spark.read.csv(folder, wide_rates.schema, header=True)


def rate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sheet quotes against the daily rate table by month and series."""
    inputs = Inputs(spark, data_dir)
    return quotes.reconcile_quotes(
        sheets.to_wide(inputs.sheet_cells()), inputs.daily_rates()
    )
