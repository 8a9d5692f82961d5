"""Tests that streams match batch results in any arrival order and process data exactly once across restarts."""

import gzip
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendmart.plans import builds
from lendmart.sources.tables import stream_table
from lendmart.sources.warehouse import Warehouse
from lendmart.streaming import deliveries, loans, runner
from tests.made_up import to_csv_text, make_labour_row, make_stat_file, update
from tests.support import rows, stop, write_inputs, write_rows

STREAMS = [
    (loans.stream_portfolio_monthly, "loans"),
    (loans.stream_fx_enrich, "loan_updates"),
    (loans.stream_loan_state, "loan_updates"),
    (loans.stream_feed_monitor, "loan_updates"),
    (deliveries.stream_statistics_files, "stat_files"),
]


@pytest.mark.parametrize("max_broadcast_keys", [0, 100])
def test_loan_state_handles_late_and_duplicate_updates(
    spark, tmp_path, warehouse_dir, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(runner, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    newer = update(1, 400, 7, amount=2)
    older = update(2, 1, 7, amount=1, default_flag=1)
    for batch_id, updates in enumerate(
        [[newer, newer], [older, update(3, 1, 10**9)], [newer]]
    ):
        write_rows(tmp_path / "in", "loan_updates", updates, str(batch_id))
    updates_df = stream_table(
        spark, str(tmp_path / "in"), "loan_updates", maxFilesPerTrigger=1
    )
    state_df = loans.current_loans(
        loans.create_loan_state_job(
            Warehouse(spark, warehouse_dir), updates_df
        ).catch_up()
    )
    assert rows(
        state_df.select(
            "loan_key", "loan_amount_usd", "update_count", "first_default_at"
        )
    ) == [
        (7, 2, 2, older["changed_at"]),
        (10**9, 1000, 1, None),
    ]


def test_file_stream_skips_duplicates_and_quarantines_malformed_files(
    spark, tmp_path, warehouse_dir
):
    landing_dir = tmp_path / "stat_files"
    landing_dir.mkdir()
    assert deliveries.stream_statistics_files(
        spark, str(tmp_path), warehouse_dir
    ).isEmpty()

    csv_text = to_csv_text(
        [
            make_labour_row("2020-01", 5),
            make_labour_row("2020-02", "np"),
            make_labour_row("2020-03", None),
        ]
    )
    (landing_dir / "labour_force_1.csv").write_text(csv_text)
    # Deliberately malformed files: an unclosed quote and a truncated gzip.
    (landing_dir / "labour_force_2.csv").write_text('obs_value\n"1')
    (landing_dir / "labour_force_3.csv.gz").write_bytes(
        gzip.compress(csv_text.encode())[:-9]
    )
    deliveries.stream_statistics_files(spark, str(tmp_path), warehouse_dir)
    (landing_dir / "labour_force_resent.csv").write_text(csv_text)
    counts_df = deliveries.stream_statistics_files(spark, str(tmp_path), warehouse_dir)

    warehouse = Warehouse(spark, warehouse_dir)
    assert rows(counts_df) == [("labour_force", 2020, 3, 2, 1)]
    assert spark.table(warehouse.sql_name("stg_labour_force")).count() == 3
    quarantined_df = warehouse.read(deliveries.QUARANTINED_FILES_TABLE).select(
        "file_name"
    )
    assert rows(quarantined_df) == [("labour_force_2.csv",), ("labour_force_3.csv.gz",)]


def test_stream_resumes_from_batch_built_warehouse(spark, tmp_path, warehouse_dir):
    data_dir = write_inputs(
        tmp_path / "in", stat_files=[make_stat_file(1, [make_labour_row("2020-01", 5)])]
    )
    builds.load_statistics_files(spark, data_dir, warehouse_dir)
    builds.build_staging(spark, data_dir, warehouse_dir)
    write_rows(
        tmp_path / "in",
        "stat_files",
        [make_stat_file(2, [make_labour_row("2020-02", None)])],
        "later",
    )

    assert rows(deliveries.stream_statistics_files(spark, data_dir, warehouse_dir)) == [
        ("labour_force", 2020, 2, 1, 0)
    ]
    staged_df = spark.table(
        Warehouse(spark, warehouse_dir).sql_name("stg_labour_force")
    )
    assert rows(staged_df.select("time_period")) == [("2020-01",), ("2020-02",)]


def test_small_batch_writes_only_changed_loans_until_compaction(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    monkeypatch.setattr("lendmart.sources.warehouse.PARTS_PER_MERGE", 3)
    warehouse = Warehouse(spark, warehouse_dir)
    row_counts = []
    for batch_id, keys in enumerate([range(50), [7], [7]]):
        write_rows(
            tmp_path / "in",
            "loan_updates",
            [update(100 * batch_id + key, batch_id, key) for key in keys],
            str(batch_id),
        )
        state_df = loans.stream_loan_state(spark, str(tmp_path / "in"), warehouse_dir)
        row_counts.append(
            [
                pq.read_table(Path(folder)).num_rows
                for folder in warehouse.folders(loans.LOAN_STATE_TABLE)
            ]
        )
    assert row_counts == [[50], [50, 1], [50]]
    assert rows(
        state_df.filter("update_count > 1").select(
            "loan_key", "update_id", "update_count"
        )
    ) == [(7, 207, 3)]
