"""Build the full warehouse or a single layer.

Each layer reads the stored tables of its upstream layers. Missing upstream tables are built from the inputs first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lendmart.concurrency import run_concurrently
from lendmart.datasets import DATASETS, MONTHLY_DATASETS, Dataset
from lendmart.jobs import layers, loading
from lendmart.jobs.rebuild import LAYER_INPUTS, RebuildProgress, rebuild
from lendmart.operators.frames import drop_audit_columns
from lendmart.operators.observations import stage_observations
from lendmart.plans.inputs import Inputs
from lendmart.sources.warehouse import Warehouse


def rebuild_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    resume: bool = True,
) -> DataFrame:
    """Rebuild all layers from the source files, optionally resuming an interrupted run; list the published tables."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = Inputs(spark, data_dir)
    sources = inputs.statistics_files(), inputs.loans(), inputs.daily_rates()
    versions = {name: inputs.version(name) for name in LAYER_INPUTS["marts"]}
    return rebuild(warehouse, *sources, RebuildProgress(warehouse, versions, resume))


def load_statistics_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw tables from the delivered CSV files and return file and row counts per dataset."""
    return loading.load_deliveries(
        Warehouse(spark, warehouse_dir), Inputs(spark, data_dir).statistics_files()
    )


def inspect_raw_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the initial profiling reports for the raw tables and return one summary row per table."""
    warehouse = Warehouse(spark, warehouse_dir)
    return layers.inspect_raw(warehouse, raw_tables(warehouse, Inputs(spark, data_dir)))


def audit_stored_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Profile all columns and count exact duplicates in the stored raw and staging tables without modifying them."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = Inputs(spark, data_dir)
    if not warehouse.has(*(dataset.raw_table for dataset in DATASETS)):
        loading.load_deliveries(warehouse, inputs.statistics_files())
    _ensure_staging(warehouse, inputs)
    return layers.profile_tables(
        warehouse,
        [table for ds in DATASETS for table in (ds.raw_table, ds.staged_table)],
    )


def build_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the three typed staging tables and return their data quality report."""
    warehouse = Warehouse(spark, warehouse_dir)
    return layers.build_staging(
        warehouse, _read_raw_tables(warehouse, Inputs(spark, data_dir), DATASETS)
    )


def build_dimensions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the three curated observation tables and report their row counts and ranges."""
    warehouse = Warehouse(spark, warehouse_dir)
    _ensure_staging(warehouse, Inputs(spark, data_dir))
    return layers.build_dimensions(warehouse)


def layer_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile stored row counts: staging should keep all rows, and publishing should drop only null-valued rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = Inputs(spark, data_dir)
    _ensure_staging(warehouse, inputs)
    _ensure_dimensions(warehouse, inputs, DATASETS)
    return layers.reconcile_row_counts(
        warehouse, _read_raw_tables(warehouse, inputs, DATASETS)
    )


def build_aud_loan_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the staged FX rates, the AUD loan fact table and its coverage reports, and return the fact table."""
    inputs = Inputs(spark, data_dir)
    return layers.build_loan_fact(
        Warehouse(spark, warehouse_dir), inputs.loans(), inputs.daily_rates()
    )


def build_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the portfolio, macro and executive marts, and return the executive mart."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = Inputs(spark, data_dir)
    run_concurrently(
        spark,
        lambda: ensure_loan_fact(warehouse, inputs),
        lambda: _ensure_dimensions(warehouse, inputs, MONTHLY_DATASETS),
    )
    return drop_audit_columns(layers.build_marts(warehouse))


def publish_portfolio_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite only the portfolio mart, directly from the input loans, and read it back through the catalog."""
    warehouse = Warehouse(spark, warehouse_dir)
    layers.write_mart(
        warehouse, layers.PORTFOLIO_MART, Inputs(spark, data_dir).portfolio_mart()
    )
    return drop_audit_columns(spark.table(warehouse.sql_name(layers.PORTFOLIO_MART)))


def unconverted_loans(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return stored loans with a null AUD amount, querying the fact table through the catalog as an analyst would."""
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_loan_fact(warehouse, Inputs(spark, data_dir))
    fact = spark.table(warehouse.register(layers.LOAN_FACT))
    return fact.filter("loan_amount_aud IS NULL").select(
        "loan_key", "issue_month", "loan_amount_usd", "fx_match_status"
    )


def ensure_loan_fact(warehouse: Warehouse, inputs: Inputs) -> None:
    if not warehouse.has(layers.LOAN_FACT):
        layers.write_loan_fact(warehouse, inputs.loans(), inputs.daily_rates())


def raw_tables(warehouse: Warehouse, inputs: Inputs) -> dict[str, DataFrame]:
    """Return the raw tables by name with all columns, from the warehouse if all exist, otherwise from the inputs."""
    names = [dataset.raw_table for dataset in DATASETS]
    return (
        {name: warehouse.read(name) for name in names}
        if warehouse.has(*names)
        else inputs.raw_tables()
    )


def staged_table(warehouse: Warehouse, inputs: Inputs, dataset: Dataset) -> DataFrame:
    """Read the stored staging table, or compute it from the raw table if it does not exist."""
    if warehouse.has(dataset.staged_table):
        return warehouse.read(dataset.staged_table)
    return stage_observations(
        _read_raw_tables(warehouse, inputs, [dataset])[dataset], dataset
    )


def _read_raw_tables(
    warehouse: Warehouse, inputs: Inputs, datasets: Iterable[Dataset]
) -> dict[Dataset, DataFrame]:
    """Read each dataset's raw table from the warehouse, falling back to the inputs."""
    return {
        ds: (warehouse.read if warehouse.has(ds.raw_table) else inputs.table)(
            ds.raw_table
        )
        for ds in datasets
    }


def _ensure_staging(warehouse: Warehouse, inputs: Inputs) -> None:
    missing = [
        dataset for dataset in DATASETS if not warehouse.has(dataset.staged_table)
    ]
    layers.write_staging(warehouse, _read_raw_tables(warehouse, inputs, missing))


def _ensure_dimensions(
    warehouse: Warehouse, inputs: Inputs, datasets: Iterable[Dataset]
) -> None:
    missing = [dataset for dataset in datasets if not warehouse.has(dataset.dim_table)]
    layers.write_dimensions(
        warehouse,
        {dataset: staged_table(warehouse, inputs, dataset) for dataset in missing},
    )
