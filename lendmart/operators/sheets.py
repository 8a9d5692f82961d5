"""Clean exchange-rate reports, given as a table of ``(sheet_id, row_idx, col_idx, kind, value)`` cells.

A report has metadata rows, a header row of series IDs, one row per day and footnotes. Cells are grouped into rows,
the rows are aggregated into one layout per sheet, and the layout is attached with a salted join. The largest record
a task holds is therefore a single sheet row, regardless of the sheet's length.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    map_from_arrays,
    sequence,
    transform,
    try_element_at,
    when,
)

from lendmart.functions.columns import column_function
from lendmart.functions.dates import iso_date, parse_cell_date
from lendmart.functions.numbers import to_decimal, to_double
from lendmart.functions.sql import (
    quote_identifier,
    aliased_exprs,
    array_positions,
    string_array_literal,
)
from lendmart.functions.text import strip, unique_names
from lendmart.operators import skew
from lendmart.schemas import RATE_SERIES

# The header row marker, the fallback header row index, and the headings treated as blank.
HEADER_MARKER = "series id"
DEFAULT_HEADER_ROW = 10
BLANK_HEADINGS = ("", "nan", "None")
DATE_HEADING = "rate_date"

ROWS_PER_SALT_BLOCK = 256
_SHEET_KEYS = ["sheet_id"]


def locate_headers(cells: DataFrame) -> DataFrame:
    """Return each sheet's ``header_row``: the first row starting with the marker, or the default if there is none."""
    return _infer_layouts(_group_cells_into_rows(cells, first_column_only=True)).select(
        "sheet_id", "header_row", "marker_found"
    )


def name_columns(cells: DataFrame) -> DataFrame:
    """Return one row per sheet and column, with a unique ``series`` name derived from the header row."""
    layouts = _infer_layouts(_group_cells_into_rows(cells)).filter(
        "last_row >= header_row"
    )
    columns = layouts.selectExpr("*", "posexplode_outer(names) AS (col_idx, series)")
    return columns.select("sheet_id", "col_idx", "header_row", "marker_found", "series")


def find_unmapped_series(
    cells: DataFrame, series_mapping: Mapping[str, str] = RATE_SERIES
) -> DataFrame:
    """Return the column names that ``to_wide`` omits, with the number of ``sheets`` that use each."""
    unmapped = name_columns(cells).filter(
        ~col("series").isin(DATE_HEADING, *series_mapping)
    )
    return unmapped.groupBy("series").agg(*aliased_exprs(sheets="count(*)"))


def date_parsing_report(cells: DataFrame) -> DataFrame:
    """Return each distinct first-column cell with its row count and parsed ISO date, if any."""
    value_counts = (
        cells.filter("col_idx = 0")
        .groupBy("kind", "value")
        .agg(*aliased_exprs(row_count="count(*)"))
    )
    stripped = value_counts.withColumn("text", strip("value"))
    return stripped.withColumn(
        "iso_date", iso_date(parse_cell_date("kind", "text"))
    ).drop("text")


def classify_rows(cells: DataFrame) -> DataFrame:
    """Return every row below a header with its ``rate_date``; ``kept`` is false for undated metadata and footnotes."""
    rows = _group_cells_into_rows(cells, first_column_only=True)
    return _rows_below_header(rows, _infer_layouts(rows)).selectExpr(
        "sheet_id", "row_idx", "rate_date", "rate_date IS NOT NULL AS kept"
    )


def coerce_values(cells: DataFrame) -> DataFrame:
    """Return the ``text`` and numeric ``value``, if any, of every quote cell in a dated row. Nothing is imputed."""
    rows = _group_cells_into_rows(cells)
    quotes = _explode_quote_cells(
        _rows_below_header(_filter_dated_rows(rows), _infer_layouts(rows))
    )
    return quotes.select(
        "sheet_id", "row_idx", "col_idx", "text", to_double("text").alias("value")
    )


def find_numeric_series(cells: DataFrame) -> DataFrame:
    """Return the columns that are numeric in at least one dated row. All others are dropped, even if named."""
    return _infer_layouts_with_series(_group_cells_into_rows(cells)).selectExpr(
        "sheet_id", "inline(kept)"
    )


def clean_rows(cells: DataFrame) -> DataFrame:
    """Return each dated row with its sheet's numeric ``series`` in column order and the corresponding ``quotes``."""
    return clean_parsed_rows(_group_cells_into_rows(cells))


def with_parsed_cells(rows: DataFrame) -> DataFrame:
    """Parse rows that already contain ``row_cells`` for ``clean_parsed_rows``, avoiding a shuffle of the cells."""
    stripped_values = transform("row_cells.value", strip)
    with_first_cell = rows.selectExpr(
        "*", "inline_outer(filter(row_cells, cell -> cell.col_idx = 0))"
    )
    parsed = with_first_cell.withColumn("value", strip("value")).withColumns(
        {
            "cells": map_from_arrays("row_cells.col_idx", stripped_values),
            "rate_date": parse_cell_date("kind", "value"),
        }
    )
    return parsed.drop("col_idx", "kind", "value")


def clean_parsed_rows(rows: DataFrame) -> DataFrame:
    """Return the same result as ``clean_rows`` from the materialized output of ``with_parsed_cells``."""
    quotes = transform(transform("kept.col_idx", _get_cell), to_double)
    return _dated_rows_with_layout(_salt_rows(rows)).select(
        "sheet_id", "row_idx", "rate_date", "kept.series", quotes.alias("quotes")
    )


def to_long(cleaned_rows: DataFrame) -> DataFrame:
    """Unpivot to one row per cleaned row and numeric series, with a null ``value`` for blank cells."""
    id_columns = cleaned_rows.drop("series", "quotes").columns
    return cleaned_rows.selectExpr(
        *id_columns, "inline(arrays_zip(series, quotes)) AS (series, value)"
    )


def clean_sheets(cells: DataFrame) -> DataFrame:
    """Return one row per dated row and numeric series. If a sheet has no such series, each appears once with nulls."""
    quotes = _dated_rows_with_layout(_group_cells_into_rows(cells)).selectExpr(
        "sheet_id", "row_idx", "rate_date", "cells", "inline_outer(kept)"
    )
    return (
        quotes.withColumn("text", _get_cell("col_idx"))
        .withColumn("value", to_double("text"))
        .drop("cells", "text")
    )


def to_wide(
    cells: DataFrame, series_mapping: Mapping[str, str] = RATE_SERIES
) -> DataFrame:
    """Return dated rows in the daily rate table's schema; ``series_mapping`` maps exact series IDs to columns."""
    rows = _group_cells_into_rows(cells)
    layouts = _infer_layouts(rows).withColumn(
        "places", expr(array_positions("names", string_array_literal(series_mapping)))
    )
    quotes = transform(
        transform("places", _get_cell),
        lambda text: to_decimal(text, precision=18, scale=6),
    )
    columns = [
        f"quotes[{i}] AS {quote_identifier(column)}"
        for i, column in enumerate(series_mapping.values())
    ]
    data_rows = _rows_below_header(_filter_dated_rows(rows), layouts).withColumn(
        "quotes", quotes
    )
    return data_rows.selectExpr("sheet_id", "row_idx", "rate_date", *columns)


def usd_quotes(cells: DataFrame) -> DataFrame:
    """Return each dated row with only its ``aud_to_usd`` rate."""
    return to_wide(cells, {"FXRUSD": RATE_SERIES["FXRUSD"]})


def build_sheet_metadata(cleaned_rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the cleaned row count, numeric ``series`` and date range of every sheet in ``cells``, even if empty."""
    rows = cleaned_rows.selectExpr("sheet_id", "rate_date", "series")
    sheets = rows.unionByName(
        cells.select("sheet_id").distinct(), allowMissingColumns=True
    ).groupBy("sheet_id")
    return sheets.agg(
        *aliased_exprs(
            row_count="count(rate_date)",
            series="flatten(collect_set(series))",
            first_date="min(rate_date)",
            last_date="max(rate_date)",
        )
    )


def summarize_sheets(sheet_metadata: DataFrame) -> DataFrame:
    """Format the output of ``build_sheet_metadata`` as a report of each sheet's size, columns and date range."""
    headings = f"if(row_count = 0, array(), array_prepend(series, '{DATE_HEADING}'))"
    return sheet_metadata.selectExpr(
        "sheet_id",
        "row_count",
        f"size({headings}) AS column_count",
        f"array_join({headings}, ',') AS column_names",
        "first_date",
        "last_date",
    )


def _group_cells_into_rows(
    cells: DataFrame, first_column_only: bool = False
) -> DataFrame:
    """Group cells by sheet row: ``cells`` maps column index to stripped text, and the first cell gives the date."""
    parsed_date = when(expr("col_idx = 0"), parse_cell_date("kind", "text"))
    # Later joins imply this filter on only some branches. Applying it explicitly lets all branches reuse one shuffle.
    valid_cells = cells.filter("sheet_id IS NOT NULL AND row_idx IS NOT NULL")
    parsed = valid_cells.withColumn("text", strip("value")).withColumn(
        "day", parsed_date
    )
    collect_expr = "collect_list(struct(col_idx, text, day))" + (
        " FILTER (WHERE col_idx = 0)" if first_column_only else ""
    )
    grouped = parsed.groupBy("sheet_id", "row_idx").agg(
        *aliased_exprs(packed=collect_expr)
    )
    rows = grouped.selectExpr(
        "sheet_id",
        "row_idx",
        "map_from_arrays(packed.col_idx, packed.text) AS cells",
        "array_max(packed.day) AS rate_date",
    )
    return _salt_rows(rows)


def _salt_rows(rows: DataFrame) -> DataFrame:
    return skew.with_salt(rows, expr(f"row_idx div {ROWS_PER_SALT_BLOCK}"))


def _infer_layouts(rows: DataFrame) -> DataFrame:
    """Return one row per sheet with its header position and ``names``, all of its column names in order."""
    is_marker = rf"try_element_at(cells, 0) RLIKE r'(?i)\A{HEADER_MARKER}\z'"
    summaries = skew.summarize_groups(
        rows,
        _SHEET_KEYS,
        *aliased_exprs(
            marker_row=f"min(row_idx) FILTER (WHERE {is_marker})",
            marked_header=f"min_by(cells, row_idx) FILTER (WHERE {is_marker})",
            usual_header=f"any_value(cells) FILTER (WHERE row_idx = {DEFAULT_HEADER_ROW})",
            last_row="max(row_idx)",
            last_column="max(array_max(map_keys(cells)))",
        ),
    )
    header_exprs = aliased_exprs(
        header_row=f"coalesce(marker_row, {DEFAULT_HEADER_ROW})",
        marker_found="marker_row IS NOT NULL",
        header="coalesce(marked_header, usual_header)",
    )
    return summaries.select("*", *header_exprs).withColumn(
        "names", _column_names("header", "last_column")
    )


@column_function
def _column_names(header: Column, last_column: Column) -> Column:
    def resolve_name(col_idx: Column) -> Column:
        text = try_element_at(header, col_idx)
        default_name = concat_ws("_", lit("col"), col_idx)
        return (
            when(col_idx == 0, DATE_HEADING)
            .when(~text.isin(*BLANK_HEADINGS), text)
            .otherwise(default_name)
        )

    return unique_names(transform(sequence(lit(0), last_column), resolve_name))


def _infer_layouts_with_series(rows: DataFrame) -> DataFrame:
    """Infer layouts and add ``kept``: the ``(col_idx, series)`` of each column with a number in a dated row.

    A column qualifies if and only if its last dated number is below the header, which avoids a row-level join.
    """
    numeric_cells = _explode_quote_cells(_filter_dated_rows(rows)).filter(
        to_double("text").isNotNull()
    )
    columns = numeric_cells.groupBy("sheet_id", "col_idx").agg(
        *aliased_exprs(last_number="max(row_idx)")
    )
    columns_by_sheet = columns.groupBy("sheet_id").agg(
        *aliased_exprs(filled="sort_array(collect_list(struct(col_idx, last_number)))")
    )
    numeric_series_expr = """
        transform(
            filter(coalesce(filled, array()), c -> c.last_number > header_row),
            c -> struct(c.col_idx AS col_idx, names[c.col_idx] AS series))"""
    return (
        _infer_layouts(rows)
        .join(columns_by_sheet.hint("merge"), "sheet_id", "left")
        .withColumn("kept", expr(numeric_series_expr))
    )


def _dated_rows_with_layout(rows: DataFrame) -> DataFrame:
    return _rows_below_header(
        _filter_dated_rows(rows), _infer_layouts_with_series(rows)
    )


def _filter_dated_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("rate_date IS NOT NULL")


def _rows_below_header(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join each row to its sheet's layout and keep the rows below the header."""
    return skew.join_summaries(rows, layouts, _SHEET_KEYS).filter(
        "row_idx > header_row"
    )


def _explode_quote_cells(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "sheet_id", "row_idx", "explode(cells) AS (col_idx, text)"
    ).filter("col_idx > 0")


@column_function
def _get_cell(col_idx: Column) -> Column:
    return try_element_at("cells", col_idx)
