"""Queries on the delivered statistics files, stored in a landing directory or as rows in a table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendmart.datasets import ALL_RAW_COLUMNS, MONTHLY_DATASETS
from lendmart.jobs import layers
from lendmart.operators import vintages
from lendmart.operators.frames import drop_audit_columns
from lendmart.operators.versions import to_timestamp_ntz_literal
from lendmart.plans.inputs import Inputs, stage_macro_datasets
from lendmart.sources import csv_files
from lendmart.sources.warehouse import Warehouse


def csv_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid files into a common all-string schema, handling varying headers, quoting and ragged rows."""
    files = Inputs(spark, data_dir).statistics_files()
    return csv_files.read_records(files, ALL_RAW_COLUMNS, carry=["file_id", "dataset"])


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file for malformed quoting, ragged records and missing columns before it is loaded."""
    return csv_files.audit_files(Inputs(spark, data_dir).statistics_files())


def csv_ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that are padded or truncated on load, with their raw text, for reporting to the publisher."""
    return csv_files.find_ragged_records(Inputs(spark, data_dir).statistics_files())


def header_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each file's header fields to normalised, unique column names."""
    return csv_files.header_columns(Inputs(spark, data_dir).statistics_files())


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each dataset's distinct headers, with their missing and extra columns."""
    return csv_files.header_layouts(Inputs(spark, data_dir).statistics_files())


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files delivered more than once, which would produce duplicate records in a full load."""
    return csv_files.find_duplicate_files(Inputs(spark, data_dir).statistics_files())


def files_to_macro_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the macro mart directly from the files, using only the latest delivery of each observation."""
    mart = vintages.current_macro_mart(
        stage_macro_datasets(Inputs(spark, data_dir).statistics_files())
    )
    return drop_audit_columns(
        layers.write_mart(Warehouse(spark, warehouse_dir), layers.MACRO_MART, mart)
    )


def macro_mart_as_known(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the point-in-time macro mart at each delivery time, or at ``as_of`` (UTC), ignoring later revisions."""
    is_monthly = col("dataset").isin([dataset.name for dataset in MONTHLY_DATASETS])
    files = Inputs(spark, data_dir).statistics_files().filter(is_monthly)
    if as_of is None:
        return vintages.macro_mart_history(stage_macro_datasets(files), files)
    staged_as_of = stage_macro_datasets(
        files.filter(col("delivered_at") <= to_timestamp_ntz_literal(as_of))
    )
    return vintages.current_macro_mart(staged_as_of).select(
        to_timestamp_ntz_literal(as_of).alias("as_of"), "*"
    )
