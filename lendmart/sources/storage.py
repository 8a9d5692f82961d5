"""Utilities for folders and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_FILES_PER_PAGE = 200_000


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lendmart-"))
    return spark.sparkContext.getCheckpointDir()


def to_absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path, since the catalog would resolve a relative one against its own directories."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return (
        path.toString()
        if path.isAbsolute()
        else file_system.makeQualified(path).toUri().getPath()
    )


def make_unique_path(parent: str, prefix: str) -> str:
    """Generate a unique path under ``parent``."""
    return f"{parent}/{prefix}_{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory, where it survives executor loss, and truncate its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


@contextmanager
def work_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a temporary folder path that is deleted on success and kept for recovery on failure."""
    folder = make_unique_path(parent, prefix)
    yield folder
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names that start with ``prefix``. Intended for small folders."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if name.startswith(prefix))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``uri`` of every file in a folder, including files that Spark's readers skip.

    The listing is checkpointed one page at a time to keep driver memory bounded.
    """
    file_system, root = _resolve_hadoop_path(spark, folder)

    def walk(parent) -> Iterator[str]:
        entries = file_system.listStatusIterator(parent)
        while entries.hasNext():
            entry = entries.next()
            yield from (
                walk(entry.getPath())
                if entry.isDirectory()
                else [entry.getPath().toUri().toString()]
            )

    uris = walk(root)
    listing = spark.sql("SELECT '' AS uri LIMIT 0")
    while page := list(islice(uris, _FILES_PER_PAGE)):
        listing = listing.union(
            checkpoint(spark.createDataFrame(pa.table({"uri": page})))
        )
    return listing


def count_files(spark: SparkSession, folder: str) -> int:
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getFileCount()


def get_size_in_bytes(spark: SparkSession, location: str) -> int:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def get_path_fingerprint(spark: SparkSession, location: str) -> str:
    """Fingerprint a file or folder by total size and modification time. Return ``''`` if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return ""
    return f"{get_size_in_bytes(spark, location)}@{file_system.getFileStatus(path).getModificationTime()}"


def read_marker(spark: SparkSession, location: str) -> str | None:
    """Return the text of a marker file, or None if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, location: str, text: str) -> None:
    """Write a marker via a temporary file and a rename, so an interruption never leaves a partial marker."""
    file_system, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(file_system, temp_path, path, rename_options)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
