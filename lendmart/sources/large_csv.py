"""Read CSV files of any size into one DataFrame of strings, in parallel even when fields contain newlines.

Spark's ``multiLine`` mode reads each file in a single task. This module reads files as lines, in input splits. A
multiline record starts on an *odd* line (one with an odd number of quotes) and ends on the next odd line. A first pass
counts the odd lines per split to determine whether each split starts or ends inside a record. Each task then
reassembles the records within its split, and only the lines of records that cross a split boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    left,
    length,
    lit,
    raise_error,
    struct,
    when,
)

from lendmart.functions import delimited
from lendmart.functions.columns import column_function
from lendmart.functions.sql import (
    quote_identifier,
    aliased_exprs,
    array_positions,
    string_array_literal,
)
from lendmart.functions.text import column_names
from lendmart.shipping import pickle_modules_by_value
from lendmart.sources import storage

MAX_BROADCAST_SPLITS = 2_000_000

_SPLIT_KEYS = ["file", "split"]
# Matches the start of a record that ends in a quoted field continuing on the next line.
_UNCLOSED_QUOTE_PATTERN = r'^\x{FEFF}?(?:(?:[^",]*|(?:"[^"]*")+),)*(?:"[^"]*")*"[^"]*$'
_RECORD_SCHEMA = "file bigint, part int, text string"
# A line's ``part`` is -1 before the header's first line, 0 on it and 1 after it.
_HEADER, _BODY = "part = 0", "part > 0"


def read_large_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """Read plain or gzip-compressed CSV files, mapping fields to columns by each file's header.

    Uses the same dialect as delivered files: short records are padded, extra fields are dropped, and an unquoted
    empty field is null. Malformed quoting fails the job.
    """
    lines = _read_lines(spark, paths)
    splits = storage.checkpoint(_summarize_splits(lines))
    files = splits.filter("split = 0")
    stats = _validate_files(files, len(paths))

    tagged_lines = _assign_partitions(lines, splits, stats["splits"])
    records = (
        _merge_multiline_records(tagged_lines)
        if stats["broken_records"]
        else tagged_lines.select("file", "part", "text")
    )
    headers = (
        records.filter(_HEADER)
        if stats["broken_headers"]
        else files.select("file", "header.text")
    )
    columns, mappings = _build_column_mappings(
        headers.join(files.select("file", "path"), "file")
    )

    body = records.filter(_BODY).filter(~col("text").isin("", "\r"))
    if any(
        path.endswith(".gz") for path in paths
    ):  # Gzip is not splittable, so repartition to parse in parallel.
        body = body.repartition(spark.sparkContext.defaultParallelism)
    fields = delimited.split_fields(_validate_record("text", "path"))
    can_broadcast = len(paths) * len(columns) <= MAX_BROADCAST_SPLITS
    parsed = (
        (broadcast(mappings) if can_broadcast else mappings)
        .join(body, "file")
        .withColumn("fields", fields)
    )
    return parsed.selectExpr(
        *(
            f"get(fields, places[{index}]) AS {quote_identifier(name)}"
            for index, name in enumerate(columns)
        )
    )


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the files' lines with their positions, setting ``odd`` to 1 for lines with an odd number of quotes."""
    # Pin the split size so that both passes see the same splits, even if executors are added or removed in between.
    read_session = spark.newSession()
    read_session.conf.set(
        "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    for conf_key in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.files.openCostInBytes",
    ):
        read_session.conf.set(conf_key, spark.conf.get(conf_key))
    source = read_session.read.text(list(paths), lineSep="\n")
    if len(source.inputFiles()) != len(paths):
        raise ValueError(
            f"Each path must name a different single file, unlike in {list(paths)}."
        )
    return source.selectExpr(
        "_metadata.file_path AS path",
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS split",
        f"monotonically_increasing_id() & {2**33 - 1} AS line_no",  # The low 33 bits index rows within a partition.
        "value AS text",
        "(octet_length(value) - octet_length(replace(value, '\"'))) % 2 AS odd",
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return one row per split with the odd-line counts in and before it, and the start of its file's ``header``."""
    is_non_empty = ~delimited.without_byte_order_mark("text").isin("", "\r")
    splits = lines.groupBy(*_SPLIT_KEYS, "path").agg(
        F.min(when(is_non_empty, struct("split", "line_no", "text"))).alias("header"),
        *aliased_exprs(
            odd_lines="sum(odd)",
            first_odd="min(line_no) FILTER (WHERE odd = 1)",
            last_odd="max(line_no) FILTER (WHERE odd = 1)",
        ),
    )
    return splits.withColumns(
        {
            "header": expr("min(header) OVER (PARTITION BY file)"),
            "odd_before": expr(
                "sum(odd_lines) OVER (PARTITION BY file ORDER BY split) - odd_lines"
            ),
            "odd_in_file": expr("sum(odd_lines) OVER (PARTITION BY file)"),
            "splits_in_file": expr("count(*) OVER (PARTITION BY file)"),
        }
    )


def _validate_files(files: DataFrame, file_count: int) -> dict:
    """Raise on a missing header or unclosed quote; otherwise return stats with the split count and multiline flags."""
    stats = files.agg(
        *aliased_exprs(
            headers="count(header)",
            unclosed="min(path) FILTER (WHERE odd_in_file % 2 = 1)",
            splits="sum(splits_in_file)",
            broken_records="bool_or(odd_in_file > 0)",
            broken_headers="bool_or(regexp_count(header.text, '\"') % 2 = 1)",
        )
    ).first()
    if stats.headers < file_count:
        raise ValueError(
            f"{file_count - stats.headers} of the {file_count} files have no header."
        )
    if stats.unclosed:
        raise ValueError(f"{stats.unclosed} has an unclosed quote.")
    return stats.asDict()


def _assign_partitions(
    lines: DataFrame, splits: DataFrame, split_count: int
) -> DataFrame:
    """Add each line's ``part`` and flag the lines of records that cross a split boundary.

    ``came_in`` marks a record that started in an earlier split, and ``goes_on`` marks one that starts in this split
    and ends in a later one. The lines of a split stay together and in order.
    """
    split_stats = splits.select(
        *_SPLIT_KEYS, "odd_before", "odd_lines", "first_odd", "last_odd", "header"
    )
    split_stats = split_stats.withColumn("header", col("header").dropFields("text"))
    if split_count <= MAX_BROADCAST_SPLITS:
        joined = lines.join(broadcast(split_stats), _SPLIT_KEYS)
    else:
        joined = (
            lines.join(split_stats, _SPLIT_KEYS)
            .repartition(*_SPLIT_KEYS)
            .sortWithinPartitions(*_SPLIT_KEYS, "line_no")
        )
    return joined.select(
        "*",
        *aliased_exprs(
            part="int((split, line_no) > header) - int((split, line_no) < header)",
            came_in="odd_before % 2 = 1 AND (odd_lines = 0 OR line_no <= first_odd)",
            goes_on="(odd_before + odd_lines) % 2 = 1 AND odd_lines > 0 AND line_no >= last_odd",
        ),
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into one row per record, keeping the ``part`` of the record's first line."""
    pickle_modules_by_value(__name__)
    local_lines = lines.filter("NOT (came_in OR goes_on)").select(
        "file", "part", "text", "odd"
    )

    # Balance and validate each fragment's quotes, so two stray quotes cannot merge much of a file into one record.
    balanced_text = expr(
        """concat(if(goes_on AND odd = 1, '', '"'), text, if(came_in AND odd = 1, '', '"'))"""
    )
    fragments = lines.filter("came_in OR goes_on")
    fragments = fragments.withColumn(
        "text", when(_validate_record(balanced_text, "path").isNotNull(), col("text"))
    )
    grouped_fragments = fragments.groupBy(
        "file", expr("if(came_in, odd_before, odd_before + odd_lines)")
    ).agg(
        *aliased_exprs(
            pieces="sort_array(collect_list(struct(split, line_no, part, text)))"
        )
    )
    cross_split_records = grouped_fragments.selectExpr(
        "file", "pieces[0].part", "array_join(pieces.text, '\\n')"
    )
    return local_lines.mapInArrow(_join_lines, _RECORD_SCHEMA).union(
        cross_split_records
    )


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate a partition's lines into records. The lines must be in file order."""
    pending_lines = None
    for batch in batches:
        lines = pa.concat_batches([pending_lines, batch]) if pending_lines else batch
        offsets = np.r_[
            0, np.flatnonzero(np.cumsum(lines["odd"].to_numpy()) % 2 == 0) + 1
        ]
        pending_lines = lines.slice(offsets[-1])
        if (
            pending_lines
            and not pc.match_substring_regex(
                pending_lines["text"][0], _UNCLOSED_QUOTE_PATTERN
            ).as_py()
        ):
            raise ValueError("A file has a stray quote.")
        records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines["text"]), "\n")
        yield lines.select(["file", "part"]).take(offsets[:-1]).append_column(
            "text", records
        )


def _build_column_mappings(headers: DataFrame) -> tuple[list[str], DataFrame]:
    """Return the union of all column names, and one row per file with their indexes in ``places`` (-1 if missing)."""
    headings = delimited.split_headings(
        _validate_record(delimited.without_byte_order_mark("text"), "path")
    )
    files = storage.checkpoint(
        headers.select("path", "file", column_names(headings).alias("names"))
    )
    first_occurrences = (
        files.selectExpr("path", "posexplode(names)")
        .groupBy("col")
        .agg(F.min(struct("path", "pos")))
    )
    columns = [
        name for name, _ in sorted(first_occurrences.collect(), key=lambda row: row[1])
    ]
    return columns, files.select(
        "path",
        "file",
        *aliased_exprs(places=array_positions("names", string_array_literal(columns))),
    )


@column_function
def _validate_record(text: Column, path: Column) -> Column:
    """Return the record without its trailing carriage return, failing the job if its quoting is malformed."""
    record = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    error = raise_error(concat(path, lit(" has a stray quote.")))
    return when(delimited.is_well_quoted(record), record).otherwise(error)
