"""Input readers and the base transformations shared by most queries. Nothing here is persisted."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendmart.datasets import (
    BUSINESS_TURNOVER,
    CODES_PER_SERIES,
    DATASETS,
    LABOUR_FORCE,
    MONTHLY_DATASETS,
    Dataset,
)
from lendmart.operators import (
    fx,
    marts,
    observations,
    quotes,
    revisions,
    series,
    sheets,
)
from lendmart.operators.frames import union_with_label, union_all
from lendmart.sources import csv_files, deliveries, storage
from lendmart.sources.deliveries import (
    MANIFEST_SUFFIX,
    STATISTICS,
    WORKBOOKS,
    DeliveryType,
)
from lendmart.sources.tables import (
    read_table,
    read_table_with_inferred_schema,
    stream_table,
)

# Cap the micro-batch size so that a failure reprocesses one batch rather than the whole backlog.
BATCH_LIMIT = {"maxBytesPerTrigger": 256 * 2**30}


class Inputs:
    """Reader for the input tables and file deliveries in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def version(self, name: str) -> str:
        """Return a fingerprint that changes whenever the input's table, landing directory or manifest changes."""
        suffixes = (".parquet", "", MANIFEST_SUFFIX)
        return ",".join(
            storage.get_path_fingerprint(self.spark, f"{self.data_dir}/{name}{suffix}")
            for suffix in suffixes
        )

    def table_stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, name, **BATCH_LIMIT)

    def delivery_stream(self, delivery_type: DeliveryType) -> DataFrame:
        return deliveries.stream_deliveries(
            self.spark, self.data_dir, delivery_type, **BATCH_LIMIT
        )

    def loans(self) -> DataFrame:
        return self.table("loans")

    def daily_rates(self) -> DataFrame:
        return self.table("fx_daily")

    def sheet_cells(self) -> DataFrame:
        return self.table("sheet_cells")

    def statistics_files(self) -> DataFrame:
        return deliveries.read_deliveries(self.spark, self.data_dir, STATISTICS)

    def workbooks(self) -> DataFrame:
        return deliveries.read_deliveries(self.spark, self.data_dir, WORKBOOKS)

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return the raw tables keyed by name, with schemas inferred from storage."""
        return {
            ds.raw_table: read_table_with_inferred_schema(
                self.spark, self.data_dir, ds.raw_table
            )
            for ds in DATASETS
        }

    def staged(self, dataset: Dataset) -> DataFrame:
        return observations.stage_observations(self.table(dataset.raw_table), dataset)

    def dimension(self, dataset: Dataset) -> DataFrame:
        return observations.to_dimension(self.staged(dataset), dataset)

    def monthly_series(
        self, datasets: Iterable[Dataset] = MONTHLY_DATASETS
    ) -> DataFrame:
        return union_all(
            series.monthly_values(self.staged(dataset), dataset) for dataset in datasets
        )

    def loaded_values(self) -> DataFrame:
        """Return all raw table rows as keyed observation values."""
        records = {
            ds: self.table(ds.raw_table).withColumn("dataset", lit(ds.name))
            for ds in DATASETS
        }
        return union_all(
            revisions.to_keyed_values(raw, dataset.raw_series_codes)
            for dataset, raw in records.items()
        )

    def monthly_rates(self) -> DataFrame:
        return fx.monthly_rates(self.daily_rates())

    def late_rates(self) -> DataFrame:
        return quotes.late_monthly_rates(
            sheets.usd_quotes(self.sheet_cells()), self.daily_rates()
        )

    def loans_in_aud(self) -> DataFrame:
        return fx.convert_loans(self.loans(), self.monthly_rates())

    def portfolio_mart(self) -> DataFrame:
        return marts.portfolio_mart(self.loans(), self.monthly_rates())

    def macro_mart(self) -> DataFrame:
        return marts.macro_mart(
            self.dimension(BUSINESS_TURNOVER), self.dimension(LABOUR_FORCE)
        )


def union_dataset_reports(report_fn: Callable[[Dataset], DataFrame]) -> DataFrame:
    """Build a report for each statistical dataset and union the results, labelled by a ``dataset`` column."""
    return union_with_label(
        {dataset.name: report_fn(dataset) for dataset in DATASETS}, "dataset"
    )


def stage_from_files(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Stage a dataset's delivered records, keeping the source file ID and delivery time on each row."""
    records = csv_files.read_dataset(files, dataset, carry=revisions.DELIVERY_ORDER)
    return observations.stage_observations(
        records, dataset, carry=revisions.DELIVERY_ORDER
    )


def stage_macro_datasets(files: DataFrame) -> dict[Dataset, DataFrame]:
    """Apply ``stage_from_files`` to the macro mart's two source datasets."""
    return {dataset: stage_from_files(files, dataset) for dataset in MONTHLY_DATASETS}


def read_delivered_values(files: DataFrame) -> DataFrame:
    """Read the delivered records of all known datasets as keyed observation values in a single file scan."""
    layouts = {
        dataset.name: [*dataset.raw_series_codes, *revisions.VALUE_COLUMNS]
        for dataset in DATASETS
    }
    code_columns = [f"code_{i}" for i in range(CODES_PER_SERIES)]
    columns = [*code_columns, *revisions.VALUE_COLUMNS]
    records = csv_files.read_aligned(
        files, layouts, columns, carry=["dataset", *revisions.DELIVERY_ORDER]
    )
    return revisions.to_keyed_values(records, code_columns)
