"""Parse delivered CSV files from a DataFrame with one row per file and the file's text in ``content``.

Spark's CSV reader applies one header to all files, silently merges records after an unclosed quote, and cannot reject
an individual file. To avoid these limitations, files are parsed here with column expressions. The task that reads a
file only validates its quoting and splits it into chunks of records, which are repartitioned for parallel parsing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    octet_length,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
)

from lendmart.datasets import DATASETS, Dataset
from lendmart.functions import delimited
from lendmart.functions.columns import column_function
from lendmart.functions.sql import (
    quote_identifier,
    literal,
    aliased_exprs,
    array_positions,
    string_array_literal,
)
from lendmart.functions.text import column_names
from lendmart.sources.deliveries import repartition_for_decoding

OK, EMPTY, MALFORMED = "ok", "empty", "malformed"
RECORDS_PER_CHUNK = 1000

_RAW_COLUMNS_BY_DATASET = {dataset.name: dataset.raw_columns for dataset in DATASETS}


def with_headers(files: DataFrame) -> DataFrame:
    """Add each file's ``status``, raw ``headings`` and sanitized, unique ``column_names``."""
    return (
        files.withColumn("content", delimited.without_byte_order_mark("content"))
        .withColumn("header", delimited.first_record("content"))
        .withColumns(
            {
                "status": _file_status("content", "header"),
                "headings": delimited.split_headings("header"),
            }
        )
        .withColumn("column_names", column_names("headings"))
    )


def with_digest(files: DataFrame) -> DataFrame:
    """Add a content ``digest`` to detect duplicate files within a dataset. Unreadable files use their name instead."""
    return files.withColumn(
        "digest", expr("concat(coalesce(sha2(content, 256), file_name), dataset)")
    )


def header_columns(files: DataFrame) -> DataFrame:
    """Return one row per file and header field with its sanitized column name, ignoring errors after the header."""
    fields = with_headers(files).selectExpr(
        "file_id", "posexplode(arrays_zip(headings, column_names))"
    )
    return fields.selectExpr(
        "file_id",
        "pos + 1 AS position",
        "col.headings AS original",
        "col.column_names AS column_name",
    )


def split_into_chunks(files: DataFrame) -> DataFrame:
    """Explode each file into one row per ``chunk``, with its status and column names. No records gives a null chunk."""
    chunk_array = when(
        col("status") == OK, delimited.chunks("content", records=RECORDS_PER_CHUNK)
    )
    chunks = with_headers(files).select(
        "*", posexplode_outer(chunk_array).alias("chunk_no", "chunk")
    )
    return repartition_for_decoding(
        chunks.drop("content", "header", "headings").fillna(0, "chunk_no"),
        "file_id",
        "chunk_no",
    )


def parse_chunks(
    chunks: DataFrame, columns: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Parse chunks into one row of strings per data record, mapping fields to columns by each file's header.

    Short records are padded with nulls and extra fields are dropped; a malformed file produces no rows. The
    file-level ``carry`` columns are passed through and come first.
    """
    return _parse_columns(chunks, string_array_literal(columns), columns, carry)


def read_records(
    files: DataFrame, columns: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Split files into chunks and parse their records with ``parse_chunks``."""
    return parse_chunks(split_into_chunks(files), columns, carry)


def read_aligned(
    files: DataFrame,
    source_columns: Mapping[str, Sequence[str]],
    columns: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Read several datasets in one scan. ``source_columns`` maps each dataset to its own names for ``columns``."""
    return _parse_columns(
        split_into_chunks(files.filter(col("dataset").isin(*source_columns))),
        _dataset_columns_sql(source_columns),
        columns,
        carry,
    )


def read_dataset(
    files: DataFrame, dataset: Dataset, carry: Sequence[str] = ()
) -> DataFrame:
    """Read one dataset's files into the schema of its raw table."""
    return read_records(
        files.filter(col("dataset") == dataset.name), dataset.raw_columns, carry
    )


def is_rejected(files_with_status: DataFrame) -> DataFrame:
    """Return the malformed files in the output of ``with_headers``."""
    return files_with_status.filter(col("status") == MALFORMED).select(
        "file_id", "dataset", "file_name", "delivered_at"
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's status and, for valid files, the ragged record counts and missing columns."""
    chunks = split_into_chunks(files).select(
        "file_id",
        "dataset",
        "status",
        *aliased_exprs(names=f"if(status = '{OK}', column_names, NULL)"),
        transform(_data_records(), delimited.count_fields).alias("widths"),
    )
    metrics = aliased_exprs(
        header_fields="array_size(names)",
        records="sum(array_size(widths))",
        short_records="sum(array_size(filter(widths, width -> width < size(names))))",
        long_records="sum(array_size(filter(widths, width -> width > size(names))))",
        missing_columns=f"array_join(array_except({_dataset_columns_sql(_RAW_COLUMNS_BY_DATASET)}, names), ',')",
    )
    return (
        chunks.groupBy("file_id", "status", "dataset", "names")
        .agg(*metrics)
        .drop("dataset", "names")
    )


def header_layouts(files: DataFrame) -> DataFrame:
    """List each dataset's distinct headers in valid files, with delivery times and schema drift from the raw table."""
    valid_files = with_headers(files).filter(col("status") == OK)
    distinct_headers = valid_files.groupBy(
        "dataset", col("column_names").alias("names")
    ).agg(
        *aliased_exprs(
            files="count(*)",
            first_delivered_at="min(delivered_at)",
            last_delivered_at="max(delivered_at)",
        )
    )
    expected_columns_sql = _dataset_columns_sql(_RAW_COLUMNS_BY_DATASET)
    return distinct_headers.selectExpr(
        "dataset",
        "array_join(names, ',') AS column_names",
        "files",
        "first_delivered_at",
        "last_delivered_at",
        f"array_join(array_except({expected_columns_sql}, names), ',') AS missing_columns",
        f"array_join(array_except(names, {expected_columns_sql}), ',') AS extra_columns",
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return the first delivery of each file that was redelivered unchanged. Batch loads ingest every copy."""
    delivery_stats = (
        with_digest(files)
        .groupBy("dataset", "digest")
        .agg(
            *aliased_exprs(
                first="min(struct(delivered_at, file_id, file_name))",
                copies="count(*)",
                last="max(delivered_at)",
            )
        )
    )
    return delivery_stats.filter("copies > 1").selectExpr(
        "first.file_id",
        "dataset",
        "first.file_name",
        "first.delivered_at",
        "copies",
        "last AS last_resent_at",
    )


def find_ragged_records(files: DataFrame) -> DataFrame:
    """Find records whose field count differs from the header's. ``record_number`` counts data records from 1."""
    chunks = split_into_chunks(files).withColumn("header_fields", size("column_names"))
    records = chunks.select(
        "file_id",
        "header_fields",
        "chunk_no",
        posexplode(_data_records()).alias("at", "record"),
    )
    ragged = records.withColumn("fields", delimited.count_fields("record")).filter(
        "fields <> header_fields"
    )
    record_number_sql = (
        f"greatest(chunk_no * {RECORDS_PER_CHUNK}, 1) + at AS record_number"
    )
    unmasked = ragged.withColumn("record", delimited.unmask("record"))
    return unmasked.selectExpr(
        "file_id", record_number_sql, "header_fields", "fields", "record"
    )


@column_function
def _file_status(content: Column, header: Column) -> Column:
    is_malformed = content.isNull() | ~delimited.is_well_quoted(content)
    return when(is_malformed, MALFORMED).when(header.isNull(), EMPTY).otherwise(OK)


@column_function
def _data_records() -> Column:
    """Return a chunk's masked records, skipping the header in the first chunk."""
    start = when(col("chunk_no") == 0, 2).otherwise(1)
    return F.slice(delimited.masked_records("chunk"), start, octet_length("chunk"))


def _parse_columns(
    chunks: DataFrame,
    source_columns_sql: str,
    columns: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    """Extract the fields named in the array ``source_columns_sql`` as ``columns``, locating them once per chunk."""
    indexed_chunks = chunks.select(
        "*", *aliased_exprs(places=array_positions("column_names", source_columns_sql))
    )
    records = indexed_chunks.select(
        *carry, "places", explode(_data_records()).alias("record")
    )
    field_exprs = [
        f"get(fields, get(places, {index})) AS {quote_identifier(column)}"
        for index, column in enumerate(columns)
    ]
    return records.withColumn("fields", delimited.field_values("record")).selectExpr(
        *carry, *field_exprs
    )


def _dataset_columns_sql(columns_by_dataset: Mapping[str, Sequence[str]]) -> str:
    """Build a SQL expression for the column names of a file's dataset, or an empty array for an unlisted dataset."""
    cases = " ".join(
        f"WHEN {literal(dataset)} THEN {string_array_literal(names)}"
        for dataset, names in columns_by_dataset.items()
    )
    return f"CASE dataset {cases} ELSE {string_array_literal([])} END"
