"""Decode workbooks into a single table of typed cells with row and column indices."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

from lendmart.shipping import pickle_modules_by_value
from lendmart.sources import xls, xlsx
from lendmart.sources.deliveries import repartition_for_decoding

_CELL_TYPE = "struct<col_idx: int, kind: string, value: string>"
_DECODED_SCHEMA = (
    f"workbook_id bigint, row_idx bigint, row_cells array<{_CELL_TYPE}>, error string"
)
_DECODED_ARROW_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "row_idx": pa.int64(),
        "row_cells": pa.list_(
            pa.struct(
                {"col_idx": pa.int32(), "kind": pa.string(), "value": pa.string()}
            )
        ),
        "error": pa.string(),
    }
)
_ROWS_PER_BATCH = 5000


def decode(workbooks: DataFrame) -> DataFrame:
    """Return the non-empty rows of each workbook's first sheet, or one row with an ``error`` for an unreadable file.

    The format (.xlsx or binary .xls) is detected from ``content`` rather than the file name.
    """
    pickle_modules_by_value(__name__, xls.__name__, xlsx.__name__)
    files_df = repartition_for_decoding(
        workbooks.select("workbook_id", "content"), "workbook_id"
    )
    # Group so that a Python worker receives one workbook at a time instead of thousands in a single batch.
    return files_df.groupBy("workbook_id").applyInArrow(
        _decode_batches, _DECODED_SCHEMA
    )


def rows(decoded_df: DataFrame) -> DataFrame:
    """Return the successfully decoded rows, with ``workbook_id`` renamed to ``sheet_id``."""
    return (
        decoded_df.filter("error IS NULL")
        .drop("error")
        .withColumnRenamed("workbook_id", "sheet_id")
    )


def cells(decoded_df: DataFrame) -> DataFrame:
    """Explode decoded rows into one row per cell, matching the ``sheet_cells`` schema."""
    return rows(decoded_df).selectExpr("sheet_id", "row_idx", "inline(row_cells)")


def get_unreadable_workbooks(decoded_df: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Return the rows of ``workbooks`` that could not be decoded, each with its ``error``."""
    return workbooks.join(
        decoded_df.filter("error IS NOT NULL").select("workbook_id", "error"),
        "workbook_id",
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoded_rows = (
        row
        for batch in batches
        for workbook_id, content in zip(*batch.columns)
        for row in _decode_workbook(workbook_id.as_py(), content.as_py())
    )
    while chunk := list(islice(decoded_rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=_DECODED_ARROW_SCHEMA)


def _decode_workbook(workbook_id: int, content: bytes | None) -> list[tuple]:
    if content is None:
        return [(workbook_id, None, None, "The file cannot be read.")]
    read_cells = (
        xls.first_sheet_cells
        if content.startswith(xls.SIGNATURE)
        else xlsx.first_sheet_cells
    )
    cells_by_row = defaultdict(dict)
    try:
        for row, column, kind, value in read_cells(content):
            if value:
                cells_by_row[row][column] = (column, kind, value)
    except MemoryError:
        raise
    except (
        Exception
    ) as error:  # A corrupt file can raise almost any exception and must not block the other files.
        return [(workbook_id, None, None, f"{type(error).__name__}: {error}")]
    return [
        (workbook_id, row, list(row_cells.values()), None)
        for row, row_cells in cells_by_row.items()
    ]
