"""Load CSV files into raw tables with string-typed columns."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sha2

from lendmart.concurrency import map_concurrently
from lendmart.datasets import DATASETS
from lendmart.functions.sql import aliased_exprs
from lendmart.operators.frames import union_with_label, union_all
from lendmart.sources import csv_files, storage
from lendmart.sources.large_csv import read_large_csv
from lendmart.sources.warehouse import Warehouse

DELIVERED_FILES = "rpt_delivered_files"
REJECTED_FILES = "rpt_rejected_files"


def raw_table(dataset: str) -> str:
    """Return a dataset's raw table name. Names changed by sanitization get a hash suffix to avoid collisions."""
    sanitized = re.sub("[^0-9a-z_]+", "_", dataset.lower())[:64]
    return (
        f"raw_{sanitized}"
        if sanitized == dataset
        else f"raw_{sanitized}_{_hash_dataset_name(dataset)[:8]}"
    )


def load_deliveries(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Overwrite each dataset's raw table from its files and return file and row counts per dataset.

    Malformed or unreadable files are skipped entirely and listed in ``rpt_rejected_files``. No other data is dropped:
    every dataset gets a table and every header gets a column. Each file is read once and each record is parsed once.
    """
    spark = warehouse.spark
    chunked_files = csv_files.split_into_chunks(
        csv_files.with_digest(files)
    ).withColumn("folder", sha2("dataset", 256))
    with storage.work_folder(
        spark, f"{warehouse.root}/_work", "chunks"
    ) as work_dir, warehouse.transaction() as txn:
        chunked_files.write.parquet(work_dir, partitionBy="folder")
        chunks = spark.read.schema(chunked_files.schema).parquet(work_dir)
        file_metadata = chunks.filter("chunk_no = 0").drop(
            "chunk_no", "chunk", "folder"
        )
        columns_by_dataset = _resolve_dataset_columns(file_metadata)
        raw_tables = {
            raw_table(dataset): csv_files.parse_chunks(
                chunks.filter(col("folder") == _hash_dataset_name(dataset)), columns
            )
            for dataset, columns in columns_by_dataset.items()
        }
        published = txn.publish_all(
            raw_tables
            | {
                DELIVERED_FILES: file_metadata,
                REJECTED_FILES: csv_files.is_rejected(file_metadata),
            }
        )

        rows = union_with_label(
            {
                dataset: published[raw_table(dataset)].select()
                for dataset in columns_by_dataset
            },
            "dataset",
        )
        count_exprs = aliased_exprs(
            files_loaded=f"count_if(status <> '{csv_files.MALFORMED}')",
            files_rejected=f"count_if(status = '{csv_files.MALFORMED}')",
            row_count="count_if(status IS NULL)",
        )
        files_and_rows = union_all(
            [published[DELIVERED_FILES].select("dataset", "status"), rows]
        )
        return txn.publish(
            "rpt_raw_load", files_and_rows.groupBy("dataset").agg(*count_exprs)
        )


def report_rejected(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    return warehouse.publish(
        REJECTED_FILES, csv_files.is_rejected(csv_files.with_headers(files))
    )


def _resolve_dataset_columns(file_metadata: DataFrame) -> dict[str, list[str]]:
    """Return each dataset's expected columns, then extra headers from valid files, or a placeholder if it has neither."""
    column_names = file_metadata.selectExpr(
        "dataset",
        f"explode_outer(if(status = '{csv_files.OK}', column_names, NULL)) AS name",
    )
    columns_by_dataset = {dataset.name: dataset.raw_columns for dataset in DATASETS}
    for dataset, headers in (
        column_names.groupBy("dataset").agg(collect_set("name")).collect()
    ):
        columns_by_dataset[dataset] = list(
            dict.fromkeys([*columns_by_dataset.get(dataset, []), *sorted(headers)])
        ) or ["col"]
    return columns_by_dataset


def _hash_dataset_name(dataset: str) -> str:
    return hashlib.sha256(dataset.encode()).hexdigest()


def load_manifest(
    warehouse: Warehouse, manifest: Iterable[tuple[str, str]]
) -> DataFrame:
    """Overwrite raw tables from bulk files of any size, given as ``(path, table)``, and return row counts per table.

    Columns are inferred from the headers. Unlike in ``load_deliveries``, a file with malformed quoting fails the load.
    """
    paths_by_table = defaultdict(list)
    for path, table in manifest:
        paths_by_table[table].append(path)

    def load_table(table: str) -> DataFrame:
        published = warehouse.publish(
            table, read_large_csv(warehouse.spark, *paths_by_table[table])
        )
        return published.agg(*aliased_exprs(row_count="count(*)"))

    return union_with_label(
        dict(
            zip(
                paths_by_table,
                map_concurrently(warehouse.spark, load_table, paths_by_table),
            )
        ),
        "table_name",
    )
