"""Discover delivered files and load them as a DataFrame with one row per file.

Statistics files and workbooks arrive in one of two forms, and every job accepts both:

* a landing folder, ``<data_dir>/stat_files/`` or ``<data_dir>/workbooks/``;
* the same files packed into ``<data_dir>/<name>.parquet``, which avoids millions of small-file reads.

In a landing folder, a file's name is its relative path, its ID is the hash of that name, and its delivery time is its
modification time. A statistics file's dataset is inferred from its name. For batch jobs, a manifest can list the files
and override this metadata. Unreadable files have null ``content``, and jobs report them the same way as corrupt files.
"""

from __future__ import annotations

import gzip
import zlib
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    regexp_replace,
    replace,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from lendmart.datasets import DATASETS
from lendmart.shipping import pickle_modules_by_value
from lendmart.sources import storage
from lendmart.sources.tables import read_table, stream_table, get_table_path

MANIFEST_SUFFIX = "_manifest.csv"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_MODIFIED_IN_UTC = "timestampadd(MILLISECOND, unix_millis(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
_DATASET_NAME_PATTERN = "|".join(dataset.name for dataset in DATASETS)
_DATASET_FROM_FILE_NAME = f"coalesce(nullif(regexp_extract(lower(file_name), '{_DATASET_NAME_PATTERN}', 0), ''), 'unknown')"


@dataclass(frozen=True)
class DeliveryType:
    """A type of delivered file. Text files ending in .gz are decompressed on read."""

    name: str
    derived_columns: tuple[str, ...]
    is_text: bool


STATISTICS = DeliveryType(
    "stat_files",
    ("xxhash64(file_name) AS file_id", f"{_DATASET_FROM_FILE_NAME} AS dataset"),
    is_text=True,
)
WORKBOOKS = DeliveryType(
    "workbooks", ("xxhash64(file_name) AS workbook_id",), is_text=False
)


def read_deliveries(
    spark: SparkSession, data_dir: str, kind: DeliveryType
) -> DataFrame:
    """Read files from the landing folder if it exists, otherwise from the Parquet table."""
    folder = _find_landing_folder(spark, data_dir, kind)
    return (
        read_folder(spark, folder, kind)
        if folder
        else read_table(spark, data_dir, kind.name)
    )


def stream_deliveries(
    spark: SparkSession, data_dir: str, kind: DeliveryType, **options: object
) -> DataFrame:
    """Stream delivered files as they arrive, passing ``options`` to the file source.

    Files whose names start with ``_`` are treated as still being written and are picked up once renamed.
    """
    folder = _find_landing_folder(spark, data_dir, kind)
    if not folder:
        return stream_table(spark, data_dir, kind.name, **options)
    return _with_file_metadata(
        _load_binary_files(spark.readStream.options(**options), folder), folder, kind
    )


def read_folder(
    spark: SparkSession,
    folder: str,
    kind: DeliveryType,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Read all files in a folder recursively, or only those listed in the manifest.

    A manifest has ``file_name`` and may override any other column except ``content``, such as ``dataset``. It
    defaults to ``<folder>_manifest.csv``, if present. Raises ``FileNotFoundError`` if a listed file is missing.
    """
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder of {kind.name} at {folder}.")
    raw_files = _load_binary_files(spark.read, folder)
    if raw_files.count() < storage.count_files(spark, folder):
        raw_files = raw_files.unionByName(
            _list_skipped_files(raw_files, folder), allowMissingColumns=True
        )
    files = _with_file_metadata(raw_files, folder, kind)

    manifest = _read_manifest(spark, folder) if manifest is None else manifest
    if manifest is None:
        return files
    missing_file = manifest.join(files, "file_name", "left_anti").first()
    if missing_file:
        raise FileNotFoundError(
            f"The manifest lists {missing_file.file_name}, which is not in {folder}."
        )
    manifest_files = files.drop(*set(manifest.columns) - {"file_name"}).join(
        manifest, "file_name"
    )
    return manifest_files.select(
        [col(name).cast(data_type) for name, data_type in files.dtypes]
    )


def repartition_for_decoding(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are expensive to decode, since Spark's size-based partitioning creates too few tasks."""
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *keys)


def _find_landing_folder(
    spark: SparkSession, data_dir: str, kind: DeliveryType
) -> str | None:
    table_path = get_table_path(data_dir, kind.name)
    folder = table_path.removesuffix(".parquet")
    if storage.exists(spark, folder):
        return folder
    if storage.exists(spark, table_path):
        return None
    raise FileNotFoundError(
        f"There are no {kind.name}: neither {folder} nor {table_path} exists."
    )


def _load_binary_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    files = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(folder)
    )
    return files.selectExpr(
        "_metadata.file_path AS uri", f"{_MODIFIED_IN_UTC} AS delivered_at", "content"
    )


def _list_skipped_files(raw_files: DataFrame, folder: str) -> DataFrame:
    """List the deliveries that Spark skips: empty files, and files ignored by name, which get null content.

    Hidden files and ``_SUCCESS`` markers from other jobs are excluded.
    """
    spark = raw_files.sparkSession
    file_name = _relative_file_name(raw_files.sparkSession, folder).alias("name")
    listing = (
        storage.list_files(spark, folder)
        .select("uri", file_name)
        .filter(~col("name").rlike(r"(\A|/)(\.|_SUCCESS\z)"))
    )
    content = when(~col("name").rlike(r"(\A|/)_|\._COPYING_\z"), lit(b"")).alias(
        "content"
    )
    return storage.checkpoint(
        listing.join(raw_files.select(file_name), "name", "left_anti").select(
            "uri", content
        )
    )


def _relative_file_name(spark: SparkSession, folder: str) -> Column:
    depth = urlsplit(
        storage.to_absolute_path(spark, folder), allow_fragments=False
    ).path.count("/")
    encoded_path = regexp_replace(
        "uri", rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/", ""
    )
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def _with_file_metadata(
    raw_files: DataFrame, folder: str, kind: DeliveryType
) -> DataFrame:
    files = raw_files.withColumn(
        "file_name", _relative_file_name(raw_files.sparkSession, folder)
    )
    if kind.is_text:
        pickle_modules_by_value(__name__)
        is_gzip = col("file_name").endswith(".gz")
        decompressed = arrow_udf(_decompress, "binary")(when(is_gzip, col("content")))
        files = files.withColumn(
            "content",
            when(is_gzip, decompressed).otherwise(col("content")).cast("string"),
        )
    return files.selectExpr(
        *kind.derived_columns, "file_name", "delivered_at", "content"
    )


def _decompress(contents: pa.Array) -> pa.Array:
    """Decompress gzip data, returning null if corrupt. Spark's codec would fail the job or silently drop the file."""

    def try_decompress(content: bytes | None) -> bytes | None:
        try:
            return content and gzip.decompress(content)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            return None

    return pa.array(
        (try_decompress(content.as_py()) for content in contents), pa.binary()
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame | None:
    path = folder.rstrip("/") + MANIFEST_SUFFIX
    return (
        spark.read.csv(path, header=True, escape='"')
        if storage.exists(spark, path)
        else None
    )
