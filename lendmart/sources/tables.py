"""Read input tables from ``<data_dir>/<name>.parquet``, either a single Parquet file or a folder of them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from lendmart.schemas import INPUT_SCHEMAS


def get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table with the schema inferred from its files, so its actual columns can be inspected."""
    return spark.read.parquet(get_table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: object
) -> DataFrame:
    """Stream an input table as new Parquet files arrive, passing ``options`` to the file source."""
    # The streaming file source accepts a single file only as a glob, so build one that matches just this path.
    glob_pattern = re.sub("t$", "[t]", get_table_path(data_dir, name))
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .options(**options)
        .parquet(glob_pattern)
    )
