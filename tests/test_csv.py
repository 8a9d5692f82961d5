"""Test CSV parsing against a character-by-character reference parser, using synthetic and often malformed input."""

import gzip
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from lendmart.functions import delimited
from lendmart.jobs import loading
from lendmart.plans import builds
from lendmart.schemas import INPUT_SCHEMAS
from lendmart.sources import csv_export, csv_files
from lendmart.sources.large_csv import read_large_csv
from lendmart.sources.warehouse import Warehouse
from tests.made_up import make_stat_file
from tests.support import assert_tables_equal, rows, write_inputs


def reference_parse_csv(text):
    """Parse CSV text into records, or return None if the quoting is malformed."""
    records = []
    fields = []
    value = None
    state = "start"
    pos = 0
    while pos <= len(text):
        token = "\r\n" if text.startswith("\r\n", pos) else text[pos : pos + 1]
        pos += len(token) or 1
        if state == "quoted":
            if not token:
                return None
            state, value = ("closed", value) if token == '"' else (state, value + token)
        elif token == '"':
            if state == "bare":
                return None
            state, value = "quoted", value + '"' if state == "closed" else ""
        elif token in (",", "\n", "\r\n", ""):
            fields = [*fields, value]
            value = None
            state = "start"
            if token != ",":
                records = records + [fields] * (fields != [None])
                fields = []
        elif state == "closed":
            return None
        else:
            state, value = "bare", (value or "") + token
    return records


def pad_record(record, width):
    return tuple((record + [None] * width)[:width])


def make_stat_files_df(spark, texts):
    return spark.createDataFrame(
        [make_stat_file(*id_and_text) for id_and_text in enumerate(texts)],
        INPUT_SCHEMAS["stat_files"],
    )


@pytest.mark.parametrize("records_per_chunk", [2, csv_files.RECORDS_PER_CHUNK])
def test_parser_matches_reference_on_random_input(
    spark, monkeypatch, records_per_chunk
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_CHUNK", records_per_chunk)
    rng = random.Random(3)
    fragments = [
        "x",
        "é",
        " ",
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        '"',
        '""',
        ',"p,\nq",',
        '\n"r""s"\n',
    ]
    texts = [
        "a,b,c\n" + "".join(rng.choices(fragments, k=rng.randint(0, 9)))
        for _ in range(3000)
    ]
    parsed = {file_id: reference_parse_csv(text) for file_id, text in enumerate(texts)}
    assert 500 < sum(records is None for records in parsed.values()) < 2500

    files = make_stat_files_df(spark, texts)
    records = csv_files.read_records(files, ["a", "b", "c"], carry=["file_id"])
    expected = [
        (file_id, *pad_record(record, 3))
        for file_id, file_records in parsed.items()
        for record in (file_records or [])[1:]
    ]
    assert sorted(rows(records), key=repr) == sorted(expected, key=repr)

    for audit in csv_files.audit_files(files).collect():
        file_records = parsed[audit.file_id]
        widths = file_records and [len(record) for record in file_records[1:]]
        counts = (
            (len(widths), sum(w < 3 for w in widths), sum(w > 3 for w in widths))
            if file_records
            else (None,) * 3
        )
        assert (audit.status, *audit[3:6]) == (
            "ok" if file_records else "malformed",
            *counts,
        )
    indexed_records = (
        (file_id, *record)
        for file_id, file_records in parsed.items()
        for record in enumerate(file_records or [])
    )
    ragged = csv_files.find_ragged_records(files).select(
        "file_id", "record_number", "fields"
    )
    assert rows(ragged) == [
        (file_id, index, len(record))
        for file_id, index, record in indexed_records
        if len(record) != 3
    ]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.none() | st.text('acnq ,"\r\n\\é'), min_size=1, max_size=5),
        min_size=10,
        max_size=40,
    )
)
def test_join_and_split_fields_round_trip(spark, records):
    df = spark.createDataFrame(
        [(record,) for record in records], "fields array<string>"
    )
    assert [
        row[0]
        for row in df.select(
            delimited.split_fields(delimited.join_fields(df.fields))
        ).collect()
    ] == records


def test_long_fields_and_files_are_not_truncated(spark):
    comment = 'a "word",\n' * 200_000
    text = (
        "id,comment\n"
        + '1,"'
        + comment.replace('"', '""')
        + '"\n'
        + '2,"x"\n' * 100_000
    )
    records = csv_files.read_records(
        make_stat_files_df(spark, [text]), ["id", "comment"]
    )
    assert rows(records.groupBy("id", "comment").count()) == [
        ("1", comment, 1),
        ("2", "x", 100_000),
    ]


def test_load_preserves_all_fields_and_reports_rejected_files(
    spark, tmp_path, warehouse_dir
):
    files = [
        make_stat_file(1, "OBS_VALUE,2016 Area\n1,north\n"),
        make_stat_file(2, "2016 Area,OBS_VALUE,Rare\nsouth,2,kept\n"),
        make_stat_file(3, 'OBS_VALUE\n"3'),
        make_stat_file(4, "Shop\nbakery\n", dataset="retail"),
        make_stat_file(5, ""),
        make_stat_file(6, [{f"heading {i}": i for i in range(120)}], dataset="Retail"),
    ]
    data_dir = write_inputs(tmp_path / "in", stat_files=files)
    for _ in range(2):
        report = builds.load_statistics_files(spark, data_dir, warehouse_dir)
        assert rows(report) == [
            ("Retail", 1, 0, 1),
            ("labour_force", 3, 1, 2),
            ("retail", 1, 0, 1),
        ]

    warehouse = Warehouse(spark, warehouse_dir)
    loaded = warehouse.read("raw_labour_force")
    assert {data_type for _, data_type in loaded.dtypes} == {"string"}
    assert rows(loaded.select("obs_value", "col_2016_area", "rare")) == [
        ("1", "north", None),
        ("2", "south", "kept"),
    ]
    assert warehouse.read("raw_retail").first().asDict() == {"shop": "bakery"}
    wide_row = warehouse.read(loading.raw_table("Retail")).first()
    assert wide_row.asDict() == {f"heading_{i}": str(i) for i in range(120)}
    assert rows(warehouse.read("rpt_rejected_files").select("file_id")) == [(3,)]


def test_skewed_file_is_distributed_across_tasks(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_CHUNK", 4)
    large_file = make_stat_file(1, "OBS_COMMENT,OBS_VALUE\n" + '"a,\nb",1\n' * 5000)
    data_dir = write_inputs(
        tmp_path / "in", stat_files=[large_file, make_stat_file(2, "OBS_VALUE\n2\n")]
    )
    builds.load_statistics_files(spark, data_dir, warehouse_dir)

    loaded = Warehouse(spark, warehouse_dir).read("raw_labour_force")
    assert rows(loaded.groupBy("obs_value", "obs_comment").count()) == [
        ("1", "a,\nb", 5000),
        ("2", None, 1),
    ]
    max_rows_per_file = max(
        count
        for _, count in rows(
            loaded.select("_metadata.file_name").groupBy("file_name").count()
        )
    )
    assert max_rows_per_file < 1.5 * 5000 / spark.sparkContext.defaultParallelism


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    return session


@pytest.mark.parametrize(
    "name, line_break",
    [("flat.csv", ""), ("broken.csv", "\r\n\n"), ("packed.csv.gz", "\n")],
)
def test_large_file_is_read_in_splits(small_splits, tmp_path, name, line_break):
    rng = random.Random(4)
    values = [
        "",
        '""',
        "plain",
        '"a ""b"", c"',
        f'"one{line_break}two"',
        '"' + f"long{line_break}" * 200 + '"',
    ]
    lines = [
        ",".join(rng.choices(values, [9, 9, 9, 9, 9, 1], k=rng.randint(0, 4)))
        for _ in range(300)
    ]
    text = f'\n"First{line_break} name",Value,value\r\n' + "\r\n".join(lines)
    content = ("\ufeff" + text).encode()
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )

    table = read_large_csv(small_splits, str(tmp_path / name))
    assert table.columns == ["first_name", "value", "value_2"]
    assert sorted(rows(table), key=repr) == sorted(
        (pad_record(record, 3) for record in reference_parse_csv(text)[1:]), key=repr
    )


@pytest.mark.parametrize("max_broadcast_splits", [0, 10_000])
def test_files_with_different_headers_are_unioned_by_name(
    small_splits, tmp_path, monkeypatch, max_broadcast_splits
):
    monkeypatch.setattr(
        "lendmart.sources.large_csv.MAX_BROADCAST_SPLITS", max_broadcast_splits
    )
    rng, expected = random.Random(5), []
    values = [
        "",
        "x",
        '"a,b"',
        '"\n"',
        '"p\n""q""\n,\r\nr"',
        '"' + "long\n" * 400 + '"',
    ]
    headers = [["a", "b", "c"], ["c", "a"], ["b", "d"], ["a"]]
    for i, (header, row_count) in enumerate(zip(headers, [400, 3, 150, 0])):
        lines = [
            ",".join(rng.choices(values, [20, 20, 20, 9, 9, 1], k=len(header)))
            for _ in range(row_count)
        ]
        text = "\n".join([",".join(header), *lines])
        (tmp_path / f"{i}.csv").write_bytes(("\ufeff" + text).encode())
        expected += [
            tuple(map(dict(zip(header, record)).get, "abcd"))
            for record in reference_parse_csv(text)[1:]
        ]

    small_splits.conf.set("spark.sql.files.openCostInBytes", 1)
    table = read_large_csv(small_splits, *map(str, tmp_path.glob("*.csv")))
    small_splits.conf.set("spark.sql.files.maxPartitionBytes", 1100)
    small_splits.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    assert table.columns == list("abcd")
    assert sorted(rows(table), key=repr) == sorted(expected, key=repr)


def test_bulk_load_fails_on_stray_quotes_in_different_splits(small_splits, tmp_path):
    (tmp_path / "bulk.csv").write_text('a,b\n1,5"\n' + "2,3\n" * 1000 + '4,6"\n')
    with pytest.raises(SparkRuntimeException, match="bulk.csv has a stray quote"):
        read_large_csv(small_splits, str(tmp_path / "bulk.csv")).collect()


@pytest.mark.parametrize("text", ["", "\ufeff\r\n\n"])
def test_bulk_load_requires_header(spark, tmp_path, text):
    (tmp_path / "bulk.csv").write_bytes(text.encode())
    with pytest.raises(ValueError, match="no header"):
        read_large_csv(spark, str(tmp_path / "bulk.csv"))


@pytest.mark.parametrize(
    "body", ['1,"bad"x\n', '1,"unclosed\n2,3\n', '1,a"b\n2,3\n4,c"d\n']
)
def test_bulk_load_fails_on_malformed_quoting(spark, tmp_path, body):
    (tmp_path / "bulk.csv").write_text("a,b\n" + body)
    with pytest.raises((ValueError, SparkRuntimeException), match="quote"):
        read_large_csv(spark, str(tmp_path / "bulk.csv")).collect()


def test_export_and_load_round_trip(spark, tiny_dir, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    table = spark.read.parquet(f"{tiny_dir}/raw_labour_force.parquet")
    export_dir = csv_export.export_table(
        warehouse, "labour", table.repartition(2, col("time_period")), "gzip"
    )
    manifest = [(path, "raw_copy") for path in spark.read.text(export_dir).inputFiles()]
    assert rows(loading.load_manifest(warehouse, manifest)) == [
        ("raw_copy", table.count())
    ]
    assert_tables_equal(warehouse.read("raw_copy"), table)
