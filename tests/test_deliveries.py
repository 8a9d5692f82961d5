"""Test that reading files from a landing directory matches reading the same files stored in a table."""

import gzip
import os
from datetime import datetime, timezone

import pytest

from lendmart.plans import builds, files, sheets
from lendmart.sources.deliveries import STATISTICS, read_deliveries
from lendmart.sources.warehouse import Warehouse
from tests.made_up import to_csv_text
from tests.support import assert_tables_equal, read_rows, rows


def export_files_with_manifest(data_dir, table, target_dir):
    """Export a table's files to a directory with a manifest, gzipping every second CSV file."""
    (target_dir / table).mkdir()
    deliveries = read_rows(data_dir, table)
    for i, delivery in enumerate(deliveries):
        content = delivery.pop("content")
        if isinstance(content, str):
            content = gzip.compress(content.encode()) if i % 2 else content.encode()
            delivery["file_name"] += ".gz" * (i % 2)
        (target_dir / table / delivery["file_name"]).write_bytes(content)
    (target_dir / f"{table}_manifest.csv").write_text(to_csv_text(deliveries))
    return str(target_dir)


def test_reads_workbooks_from_landing_directory(spark, small_dir, tmp_path):
    result = sheets.workbook_scan(
        spark, export_files_with_manifest(small_dir, "workbooks", tmp_path)
    )
    assert_tables_equal(result, sheets.workbook_scan(spark, small_dir))


def test_metadata_is_inferred_from_file_name_and_mtime_without_manifest(
    spark, tmp_path
):
    landing_dir = tmp_path / "stat_files"
    landing_dir.mkdir()
    (landing_dir / "Labour_Force 1+1%.csv").write_text("a\n1")
    (landing_dir / "notes.csv").write_text("")
    mtime = datetime(2021, 4, 1, 12, tzinfo=timezone.utc).timestamp()
    os.utime(landing_dir / "Labour_Force 1+1%.csv", (mtime, mtime))

    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    result = read_deliveries(session, str(tmp_path), STATISTICS)
    assert rows(result.drop("file_id")) == [
        ("labour_force", "Labour_Force 1+1%.csv", datetime(2021, 4, 1, 12), "a\n1"),
        ("unknown", "notes.csv", None, ""),
    ]
    assert result.select("file_id").distinct().count() == 2


def test_every_landing_file_is_loaded_or_reported_as_rejected(
    spark, tmp_path, warehouse_dir
):
    valid_csv = b"obs_value\n1\n"
    file_contents = {
        "labour_force.csv.gz": gzip.compress(valid_csv),
        "2021/labour_force.csv": valid_csv,
        "_labour_force.csv": valid_csv,
        "labour_force_cut.csv.gz": gzip.compress(valid_csv * 99)[
            :-9
        ],  # Deliberately truncated.
        "_SUCCESS": b"",
    }
    (tmp_path / "stat_files/2021").mkdir(parents=True)
    for name, content in file_contents.items():
        (tmp_path / "stat_files" / name).write_bytes(content)

    assert rows(builds.load_statistics_files(spark, str(tmp_path), warehouse_dir)) == [
        ("labour_force", 2, 2, 2)
    ]
    rejected = Warehouse(spark, warehouse_dir).read("rpt_rejected_files")
    assert rows(rejected.select("file_name")) == [
        ("_labour_force.csv",),
        ("labour_force_cut.csv.gz",),
    ]


def test_file_listed_in_manifest_must_exist(spark, tmp_path):
    (tmp_path / "stat_files").mkdir()
    (tmp_path / "stat_files_manifest.csv").write_text(
        "file_name,dataset\nlost.csv,labour_force\n"
    )
    with pytest.raises(FileNotFoundError, match="lost.csv"):
        read_deliveries(spark, str(tmp_path), STATISTICS)


def test_missing_input_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no workbooks"):
        sheets.clean_rate_workbooks(spark, str(tmp_path))
