"""Test workbook jobs by writing known cells to files and comparing the output with SQL results for the same cells."""

import csv
from collections.abc import Iterator
from cProfile import Profile
from datetime import date
from itertools import groupby
from pathlib import Path
from struct import pack

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from lendmart import crosscheck
from lendmart.plans import sheets
from lendmart.sources import workbooks, xls, xlsx
from lendmart.sources.warehouse import Warehouse
from lendmart.streaming.deliveries import stream_workbook_rates
from tests import odd_rows
from tests.made_up import make_sheet_cells, make_workbook
from tests.support import (
    assert_tables_equal,
    run_duckdb_query,
    compute_expected,
    read_rows,
    rows,
    write_inputs,
    write_rows,
)
from tests.workbook_files import (
    make_biff_record,
    make_biff_substream,
    xls_from_records,
    xlsx_from_cells,
    xlsx_from_xml,
)

EDGE_CASE_SHEET_ID = 6
# Deliberately corrupt files: a non-workbook, a truncated file of each format, and one that fails after its first cell.
CORRUPT_WORKBOOKS = [
    make_workbook(-1, b"<html>Not found</html>"),
    make_workbook(-2, xlsx_from_xml("")[:200]),
    make_workbook(-3, xls_from_records([])[:700]),
    make_workbook(-4, xlsx_from_xml('<row><c><v>1</v></c><c t="s"><v>7</v></c></row>')),
]


@pytest.fixture(scope="module")
def known(small_dir, tmp_path_factory):
    """Create a data directory whose workbooks match its ``sheet_cells``, delivered out of ID order with timestamp ties."""
    edge_case_rows = {
        0: ["Series ID", 'a,"b"', "#c\\\nd"],
        1: [date(2014, 1, 3), 1e-7],
        2: [date(2014, 1, 2), None, 2],
    }
    cells = (
        read_rows(small_dir, "sheet_cells")
        + odd_rows.SHEET_CELLS
        + make_sheet_cells(EDGE_CASE_SHEET_ID, edge_case_rows)
    )
    cells_by_sheet = groupby(
        sorted(cells, key=lambda cell: cell["sheet_id"]), lambda cell: cell["sheet_id"]
    )
    workbook_rows = [
        make_workbook(sheet_id, xlsx_from_cells(sheet_cells), day=-sheet_id % 5)
        for sheet_id, sheet_cells in cells_by_sheet
    ]
    data_dir = tmp_path_factory.mktemp("known")
    return write_inputs(
        data_dir,
        sheet_cells=cells,
        workbooks=workbook_rows + CORRUPT_WORKBOOKS,
        loans=read_rows(small_dir, "loans"),
    )


def query_latest_records(
    data_dir, statement_name, columns, partition_key, condition
) -> pa.Table:
    return run_duckdb_query(
        data_dir,
        f"""SELECT {columns} FROM ({crosscheck.render_statement(statement_name)}) JOIN workbooks ON sheet_id = workbook_id
            WHERE {condition} QUALIFY 1 = row_number() OVER (
                PARTITION BY {partition_key} ORDER BY delivered_at DESC, workbook_id DESC, row_idx DESC)""",
    )


def test_workbook_scan_returns_cells_and_reports_corrupt_files(
    spark, known, warehouse_dir
):
    expected_cells = run_duckdb_query(
        known, "SELECT * RENAME (sheet_id AS workbook_id) FROM sheet_cells"
    )
    assert_tables_equal(
        sheets.workbook_scan(spark, known, warehouse_dir), expected_cells
    )
    unreadable_df = Warehouse(spark, warehouse_dir).read("rpt_unreadable_workbooks")
    assert rows(unreadable_df.filter("error <> ''").select("workbook_id")) == [
        (-4,),
        (-3,),
        (-2,),
        (-1,),
    ]


def xls_with_number(number: float) -> bytes:
    return xls_from_records([make_biff_record(0x0203, pack("<HHHd", 0, 0, 0, number))])


def test_worker_receives_one_workbook_per_batch(spark, tmp_path, monkeypatch):
    original_decode = workbooks._decode_batches

    def check_batch_size(batch):
        if batch.num_rows > 1:
            raise ValueError(f"a worker was handed {batch.num_rows} workbooks at once")
        return batch

    def decode_with_size_check(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return original_decode(map(check_batch_size, batches))

    monkeypatch.setattr(workbooks, "_decode_batches", decode_with_size_check)
    data_dir = write_inputs(
        tmp_path,
        workbooks=[
            make_workbook(number, xls_with_number(number)) for number in range(500)
        ],
    )
    expected_rows = [(number, 0, 0, "number", str(number)) for number in range(500)]
    assert rows(sheets.workbook_scan(spark, data_dir)) == expected_rows


def test_decodes_workbooks_with_duplicate_or_null_ids(spark):
    workbook_rows = [
        (workbook_id, xls_with_number(number))
        for number, workbook_id in enumerate([None, None, 1, 1])
    ]
    empty_workbook = (2, xls_from_records([]))
    unreadable_workbook = (3, None)
    workbooks_df = spark.createDataFrame(
        [*workbook_rows, empty_workbook, unreadable_workbook],
        "workbook_id bigint, content binary",
    )
    decoded_df = workbooks.decode(workbooks_df)
    assert rows(workbooks.cells(decoded_df).select("sheet_id", "value")) == [
        (None, "0"),
        (None, "1"),
        (1, "2"),
        (1, "3"),
    ]
    assert rows(workbooks.get_unreadable_workbooks(decoded_df, workbooks_df)) == [
        (*unreadable_workbook, "The file cannot be read.")
    ]


def test_exports_one_clean_csv_per_workbook(spark, known, tiny_dir, warehouse_dir):
    sheets.clean_rate_workbooks(spark, tiny_dir, warehouse_dir)
    cleaned_df = sheets.clean_rate_workbooks(spark, known, warehouse_dir)
    from_clause = (
        f"FROM ({crosscheck.render_statement('sheet_clean')}) WHERE series IS NOT NULL"
    )
    assert_tables_equal(
        cleaned_df,
        run_duckdb_query(
            known,
            f"SELECT sheet_id AS workbook_id, rate_date, series, value {from_clause}",
        ),
    )

    warehouse = Warehouse(spark, warehouse_dir)
    expected_report = compute_expected(known, "sheet_qa_report")
    assert_tables_equal(warehouse.read("rpt_clean_rates"), expected_report)
    columns = ["edge", "sheet_id", "row_idx", "position"]
    preview_df = warehouse.read("rpt_clean_rates_preview")
    assert_tables_equal(
        preview_df.select(columns),
        compute_expected(known, "sheet_head_and_tail").select(columns),
    )

    export_dir = Path(warehouse.export_path("clean_rates"))
    for summary in expected_report.to_pylist():
        (csv_path,) = export_dir.glob(f"sheet_id={summary['sheet_id']}/*.csv")
        header, *data_rows = csv.reader(csv_path.open(newline=""))
        assert ",".join(header) == (summary["column_names"] or "rate_date")
        assert [row[0] for row in data_rows] == sorted(
            row[0] for row in data_rows
        ) and len(data_rows) == summary["row_count"]
    (edge_case_path,) = export_dir.glob(f"sheet_id={EDGE_CASE_SHEET_ID}/*.csv")
    assert (
        edge_case_path.read_text()
        == 'rate_date,"a,""b""","#c\\\nd"\n2014-01-02,,2.0\n2014-01-03,1.0E-7,\n'
    )


def test_export_creates_one_file_per_workbook_and_tables_keep_checksums(
    spark, tmp_path, warehouse_dir
):
    content = xlsx_from_cells(
        make_sheet_cells(1, {0: ["Series ID", "FXRUSD"], 1: [date(2015, 3, 2), 0.25]})
    )
    data_dir = write_inputs(
        tmp_path / "in",
        workbooks=[make_workbook(1, content), make_workbook(2, content)],
    )
    sheets.clean_rate_workbooks(spark, data_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    files = Path(warehouse.export_path("clean_rates")).glob("sheet_id=*/*")
    assert [file.read_bytes() for file in files] == [
        b"rate_date,FXRUSD\n2015-03-02,0.25\n"
    ] * 2
    warehouse.publish("mart_x", spark.range(1))
    assert list(Path(warehouse.path("mart_x")).rglob("*.parquet.crc"))


def test_export_scans_cleaned_rows_once_and_quotes_only_headers(
    spark, tiny_dir, monkeypatch, capsys
):
    monkeypatch.setattr(
        DataFrameWriter, "csv", lambda writer, *_, **__: writer._df.explain()
    )
    sheets.clean_rate_workbooks(spark, tiny_dir)
    plan = capsys.readouterr().out
    assert plan.count("FileScan parquet") == 1
    assert plan.index("RLIKE") > plan.index("FileScan parquet") > plan.index("Union")


def test_portfolio_conversion_uses_latest_delivered_rates(spark, known):
    rates = query_latest_records(
        known, "sheet_to_wide", "rate_date, aud_to_usd", "rate_date", "aud_to_usd > 0"
    )
    assert_tables_equal(
        sheets.workbooks_to_portfolio(spark, known),
        compute_expected(known, "portfolio_monthly", fx_daily=rates),
    )


def test_workbook_stream_keeps_latest_rates(spark, known, tmp_path, warehouse_dir):
    workbook_rows = read_rows(known, "workbooks")
    for batch_idx in range(3):
        write_rows(
            tmp_path / "in", "workbooks", workbook_rows[batch_idx::3], str(batch_idx)
        )
        current_rates_df = stream_workbook_rates(
            spark, str(tmp_path / "in"), warehouse_dir
        )
    columns = "rate_date, series, value, workbook_id"
    assert_tables_equal(
        current_rates_df,
        query_latest_records(
            known, "sheet_clean", columns, "rate_date, series", "value IS NOT NULL"
        ),
    )
    quarantined_df = Warehouse(spark, warehouse_dir).read("rpt_set_aside_workbooks")
    assert rows(quarantined_df.select("content")) == sorted(
        (workbook["content"],) for workbook in CORRUPT_WORKBOOKS
    )


def test_xlsx_cell_types_and_positions():
    shared_strings = (
        "<si><r><t>FXR</t></r><r><t>USD </t></r><rPh><t>hint</t></rPh></si>"
    )
    content = xlsx_from_xml(
        '<row r="3"><c r="AB3" t="s"><v>0</v></c><c><v>1.50</v></c><c t="e"><v>#N/A</v></c><c s="1"/></row>'
        '<row><c t="str"><f>A1</f><v>text</v></c><c t="b"><v>0</v></c><c t="d"><v>2014-01-02</v></c></row>',
        shared_strings,
    )
    assert list(xlsx.first_sheet_cells(content)) == [
        (2, 27, "text", "FXRUSD "),
        (2, 28, "number", "1.50"),
        (3, 0, "text", "text"),
        (3, 1, "bool", "false"),
        (3, 2, "date", "2014-01-02"),
    ]


def test_decoding_large_sheet_makes_few_python_calls_per_cell():
    cells = make_sheet_cells(
        1, {row_idx: range(row_idx, row_idx + 20) for row_idx in range(500)}
    )
    content = xlsx_from_cells(cells)
    with Profile(builtins=False) as profile:
        decoded_cells = list(xlsx.first_sheet_cells(content))
    assert decoded_cells == [
        (cell["row_idx"], cell["col_idx"], cell["kind"], cell["value"])
        for cell in cells
    ]
    assert sum(entry.callcount for entry in profile.getstats()) < 5 * len(cells)


def test_resolves_duplicate_and_misplaced_cells_by_address_and_rejects_incomplete_xml(
    spark,
):
    # Both workbooks are synthetic and deliberately malformed.
    irregular_xlsx = xlsx_from_xml(
        '<row r="1"><c r="B1"><v>1</v></c><c r="a3"><v>2</v></c><c><v>3</v></c></row><row/>'
        '<narrow><c r="C1"><v>9</v></c></narrow>'
        '<row r="1"><c r="A1"><v>4</v></c><c r="B1" t="str"><v>5</v></c><c r="B1" t="s"><v>0</v></c></row>',
        "<si><t/></si>",
    )
    incomplete_xlsx = xlsx_from_xml("<row><c><v>1</v></c></row><!--")
    decoded_df = workbooks.decode(
        spark.createDataFrame(
            [(1, irregular_xlsx), (2, incomplete_xlsx)], ["workbook_id", "content"]
        )
    )
    cells_df = workbooks.cells(decoded_df).select("row_idx", "col_idx", "kind", "value")
    assert rows(cells_df) == [
        (0, 0, "number", "4"),
        (0, 1, "text", "5"),
        (2, 0, "number", "2"),
        (2, 1, "number", "3"),
    ]
    assert rows(
        decoded_df.filter("error LIKE 'ParseError%'").select("workbook_id")
    ) == [(2,)]


def test_xls_cell_types():
    def make_cell_record(record_type, row_idx, col_idx, struct_format, *values):
        return make_biff_record(
            record_type, pack("<HHH" + struct_format, row_idx, col_idx, 0, *values)
        )

    content = xls_from_records(
        [
            make_cell_record(0x0203, 0, 0, "d", 41641.75),
            make_cell_record(0x027E, 0, 1, "i", -7 << 2 | 2),
            make_cell_record(0x00BD, 1, 1, "iHiH", 8912 << 2 | 3, 0, 0x3FF80000, 2),
            make_cell_record(0x0205, 2, 0, "BB", 1, 0),
            make_cell_record(0x0205, 2, 1, "BB", 0x2A, 1),
            make_cell_record(0x0204, 3, 0, "HB4s", 4, 0, b"caf\xe9"),
            make_biff_substream(0x20, make_cell_record(0x0203, 0, 0, "d", 999)),
            make_cell_record(0x0006, 4, 0, "d8x", 2.5),
            make_cell_record(0x0006, 4, 1, "B5xH8x", 0, 0xFFFF),
            make_biff_record(0x0207, pack("<HB", 2, 0) + b"ok"),
        ]
    )
    assert list(xls.first_sheet_cells(content)) == [
        (0, 0, "number", "41641.75"),
        (0, 1, "number", "-7"),
        (1, 1, "number", "89.12"),
        (1, 2, "number", "1.5"),
        (2, 0, "bool", "true"),
        (3, 0, "text", "café"),
        (4, 0, "number", "2.5"),
        (4, 1, "text", "ok"),
    ]


def test_xls_shared_strings_span_multiple_records():
    shared_string_records = [
        make_biff_record(0x00FC, pack("<IIHBH", 3, 3, 5002, 8, 1) + b"x" * 5000),
        make_biff_record(0x003C, b"\x01" + "€–".encode("utf-16-le") + b"\0\0"),
        make_biff_record(0x003C, b"\0\0" + pack("<HB", 3, 0) + b"two"),
        make_biff_record(0x003C, pack("<HB", 5, 0) + b"three"),
    ]
    cell_records = [
        make_biff_record(0x00FD, pack("<HHHI", 0, idx, 0, idx)) for idx in range(3)
    ]
    values = [
        cell[-1]
        for cell in xls.first_sheet_cells(
            xls_from_records(cell_records, shared_string_records)
        )
    ]
    assert values == ["x" * 5000 + "€–", "two", "three"]


def test_rejects_encrypted_xls():
    with pytest.raises(ValueError, match="encrypted"):
        list(
            xls.first_sheet_cells(
                xls_from_records([], [make_biff_record(0x002F, bytes(6))])
            )
        )
