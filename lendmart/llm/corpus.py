"""Helpers for selecting document columns, building row keys and running skew-safe lookup joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from lendmart.operators import skew


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(document_id(), text_or_empty().alias("text"))


def row_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    # Cast up front: joins implicitly cast keys that differ in nullability, making Spark lose the output partitioning.
    return (
        struct(document_id(), xxhash64(text_or_empty()))
        .cast("struct<doc_id:long,digest:long>")
        .alias("row_key")
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``row_key`` and the input columns nested in a ``row`` struct to avoid collisions with operator columns."""
    return docs.select(row_key(), struct("*").alias("row"))


def join_on_row_key(
    df: DataFrame, lookup: DataFrame, lookup_count: int, how: str
) -> DataFrame:
    """Join a narrow ``lookup`` on ``row_key``, broadcasting it if ``lookup_count`` is small to avoid shuffling ``df``."""
    return df.join(
        lookup.hint(
            "broadcast" if lookup_count <= skew.MAX_BROADCAST_ENTRIES else "merge"
        ),
        "row_key",
        how,
    )


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Inner-join ``df`` to a checkpointed ``lookup`` with one narrow row per ``key``, handling skewed keys."""
    return skew.join_lookup(df, lookup, lookup.count(), [key], salt_by, "inner")
