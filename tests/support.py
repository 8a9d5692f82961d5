"""Helpers for building test input tables and comparing results against DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lendmart import crosscheck
from lendmart.schemas import INPUT_SCHEMAS

# Maps each job to its reference SQL statement where the names differ.
EXPECTED_RESULT_ALIASES = {
    "build_aud_loan_fact": "loans_in_aud",
    "build_dimensions": "dimension_report",
    "build_marts": "portfolio_with_macro",
    "build_staging": "staging_report",
    "export_wide_rates": "sheet_to_wide",
    "inspect_raw_tables": "raw_table_report",
    "publish_portfolio_mart": "portfolio_monthly",
    "stream_portfolio_monthly": "portfolio_monthly",
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*_: object) -> None:
    raise SimulatedJobFailure


def get_arrow_schema(table: str) -> pa.Schema:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE TABLE t ({INPUT_SCHEMAS[table].replace('timestamp_ntz', 'timestamp')})"
    )
    return connection.sql("FROM t").to_arrow_table().schema


def write_rows(
    data_dir: Path, table: str, rows: Iterable[Mapping], part: str = "0"
) -> None:
    """Write rows to a Parquet part file of an input table. Missing columns default to null."""
    (data_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), get_arrow_schema(table)),
        data_dir / f"{table}.parquet/{part}.parquet",
    )


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables and return the data directory. Unspecified tables are empty."""
    for table in INPUT_SCHEMAS:
        write_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, sql: str, **overrides: pa.Table) -> pa.Table:
    """Run SQL against the tables in a data directory, with optional per-table overrides."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if table in overrides:
            connection.register(table, overrides[table])
        elif path.exists():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection.sql(sql).to_arrow_table()


def compute_expected(data_dir: str, name: str, **overrides: pa.Table) -> pa.Table:
    """Compute the expected result of a query or job using DuckDB."""
    return run_duckdb_query(
        data_dir,
        crosscheck.render_statement(EXPECTED_RESULT_ALIASES.get(name, name)),
        **overrides,
    )


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorting by non-float columns first so rounding errors do not affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    values = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        values, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, wanted: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding errors."""
    columns = actual.schema.names
    assert columns == wanted.schema.names
    actual_rows = rows(actual)
    expected_rows = rows(wanted)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row and not all(
            map(_is_close, actual_row, expected_row)
        ):
            assert dict(zip(columns, actual_row)) == dict(zip(columns, expected_row))
    assert len(actual_rows) == len(expected_rows)


def _is_close(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted
