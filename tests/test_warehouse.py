"""Tests for warehouse publishing, rebuilds and merges, including interrupted runs."""

import os
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from lendmart.jobs import layers, publishing
from lendmart.jobs.rebuild import RebuildProgress
from lendmart.operators import fx, marts
from lendmart.operators.quality import QualityError, require
from lendmart.plans import builds, credit, merges, quality
from lendmart.plans.inputs import Inputs
from lendmart.sources import storage
from lendmart.sources.warehouse import Warehouse
from tests.made_up import (
    make_labour_row,
    make_loan,
    make_fx_rate,
    make_sheet_cells,
    make_stat_file,
    update,
)
from tests.support import (
    SimulatedJobFailure,
    assert_tables_equal,
    compute_expected,
    rows,
    stop,
    write_inputs,
    write_rows,
)


def list_data_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def test_publish_replaces_table_and_registers_it_in_catalog(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    assert not warehouse.has("mart_x")
    for row_count in (5, 2):
        warehouse.publish(
            "mart_x",
            spark.range(row_count).selectExpr("id", "int(id % 3) AS part"),
            "part",
        )
    assert rows(spark.table(warehouse.sql_name("mart_x"))) == [(0, 0), (1, 1)]

    [superseded_path] = warehouse.superseded("mart_x")
    assert spark.read.parquet(superseded_path).count() == 5

    spark.sql(f"DROP TABLE {warehouse.sql_name('mart_x')}")
    assert rows(spark.table(Warehouse(spark, warehouse_dir).register("mart_x"))) == [
        (0, 0),
        (1, 1),
    ]


def test_warehouse_accepts_relative_path(spark, warehouse_dir):
    warehouse = Warehouse(spark, os.path.relpath(f"{warehouse_dir} b") + "/")
    assert rows(warehouse.publish("mart_x", spark.range(2))) == rows(
        spark.table(warehouse.register("mart_x"))
    )
    assert list_data_files(f"{warehouse_dir} b/marts/mart_x")


def test_failed_write_preserves_previous_table(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.publish("mart_x", spark.range(3))
    with pytest.raises(Exception, match="on purpose"):
        warehouse.publish(
            "mart_x",
            spark.range(3).selectExpr(
                "if(id = 2, raise_error('on purpose'), id) AS id"
            ),
        )
    assert (
        rows(warehouse.read("mart_x"))
        == rows(spark.table(warehouse.sql_name("mart_x")))
        == [(0,), (1,), (2,)]
    )


def test_warehouses_with_same_basename_are_isolated(spark, tmp_path):
    prod, test = (
        Warehouse(spark, f"{tmp_path}/{name}/wh") for name in ("prod", "test")
    )
    prod.publish("mart_x", spark.range(1))
    test.publish("mart_x", spark.range(2))
    assert [
        spark.table(warehouse.sql_name("mart_x")).count()
        for warehouse in (prod, test, prod)
    ] == [1, 2, 1]


def inject_failure_before_commit(patch, table):
    """Make the table's commit file write fail, after all data and other markers have been written."""
    write_marker = storage.write_marker

    def write_unless_commit(spark, location, text):
        (stop if "/_commits/" in location and table in text else write_marker)(
            spark, location, text
        )

    patch.setattr(storage, "write_marker", write_unless_commit)


def test_publish_all_is_atomic(spark, warehouse_dir, monkeypatch):
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.publish("mart_x", spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        inject_failure_before_commit(patch, "mart_y")
        warehouse.publish_all({"mart_x": spark.range(2), "mart_y": spark.range(2)})
    assert warehouse.read("mart_x").count() == 1 and not warehouse.has("mart_y")


@pytest.mark.parametrize("name", ["loans", "raw_../x", "raw_A"])
def test_publish_rejects_invalid_table_names(spark, warehouse_dir, name):
    with pytest.raises(ValueError):
        Warehouse(spark, warehouse_dir).publish(name, spark.range(1))


def test_resumed_rebuild_reruns_layers_with_changed_inputs(
    spark, tmp_path, warehouse_dir
):
    inputs = Inputs(spark, write_inputs(tmp_path / "in"))
    built_layers = []

    def run_partial_rebuild(resume=True):
        versions = {
            name: inputs.version(name) for name in ("stat_files", "loans", "fx_daily")
        }
        progress = RebuildProgress(Warehouse(spark, warehouse_dir), versions, resume)
        for layer in ("raw", "loan_fact"):
            progress.run(layer, partial(built_layers.append, layer))

    run_partial_rebuild()
    run_partial_rebuild()
    write_rows(tmp_path / "in", "fx_daily", [make_fx_rate("2015-03-02", 0.5)], "late")
    run_partial_rebuild()
    run_partial_rebuild(resume=False)
    assert built_layers == ["raw", "loan_fact", "loan_fact", "raw", "loan_fact"]


def test_failed_build_preserves_previous_mart(spark, tmp_path, warehouse_dir):
    data_dir = write_inputs(
        tmp_path / "in",
        loans=[make_loan(1)],
        fx_daily=[make_fx_rate("2015-03-02", 0.5)],
    )
    before = rows(builds.publish_portfolio_mart(spark, data_dir, warehouse_dir))
    write_rows(tmp_path / "in", "fx_daily", [make_fx_rate("2015-03-03", 0)], "late")
    with pytest.raises(Exception, match="rate of zero"):
        builds.publish_portfolio_mart(spark, data_dir, warehouse_dir)
    assert (
        rows(
            Warehouse(spark, warehouse_dir)
            .read(layers.PORTFOLIO_MART)
            .drop("mart_loaded_at")
        )
        == before
    )


def test_zero_rate_or_join_fanout_preserves_previous_rates_and_fact(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    data_dir = write_inputs(
        tmp_path / "in",
        loans=[make_loan(1)],
        fx_daily=[make_fx_rate("2015-03-02", 0.5)],
    )
    warehouse = Warehouse(spark, warehouse_dir)
    tables = (layers.STAGED_RATES, layers.LOAN_FACT)
    builds.build_aud_loan_fact(spark, data_dir, warehouse_dir)
    before = [rows(warehouse.read(table)) for table in tables]

    monthly_rates = fx.monthly_rates
    monkeypatch.setattr(
        fx,
        "monthly_rates",
        lambda daily_df: monthly_rates(daily_df).union(monthly_rates(daily_df)),
    )
    with pytest.raises(QualityError, match="grain_kept"):
        builds.build_aud_loan_fact(spark, data_dir, warehouse_dir)
    write_rows(tmp_path / "in", "fx_daily", [make_fx_rate("2015-03-03", 0)], "late")
    inputs = Inputs(spark, data_dir)
    outcome, cause = publishing.try_release(
        warehouse, 1, inputs.loans(), inputs.daily_rates()
    )
    assert outcome == publishing.BUILD_FAILED and "rate of zero" in cause
    assert [rows(spark.table(warehouse.sql_name(table))) for table in tables] == before


def test_release_evaluates_loans_once(spark, tmp_path, warehouse_dir):
    loans = [make_loan(1), make_loan(2, None), make_loan(3, "2015-03-15", None)]
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path / "in", loans=loans, fx_daily=[make_fx_rate("2015-03-02", 0.5)]
        ),
    )
    warehouse = Warehouse(spark, warehouse_dir)
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    instrumented_df = inputs.loans().mapInArrow(count_rows, inputs.loans().schema)
    assert (
        publishing.try_release(
            warehouse, 1, instrumented_df, inputs.daily_rates()
        ).outcome
        == publishing.PUBLISHED
    )
    assert row_counter.value == 3
    assert rows(warehouse.read("rpt_loan_grain")) == [(3, 3, True)]
    assert warehouse.read("rpt_loan_sample").count() == 3
    assert_tables_equal(
        warehouse.read("rpt_fx_coverage"),
        compute_expected(inputs.data_dir, "fx_qa_report"),
    )


@pytest.mark.parametrize("second_key", [1, None])
def test_duplicate_or_null_key_fails_release_before_writing_reports(
    spark, tmp_path, warehouse_dir, second_key
):
    inputs = Inputs(
        spark,
        write_inputs(tmp_path / "in", loans=[make_loan(1), make_loan(second_key)]),
    )
    warehouse = Warehouse(spark, warehouse_dir)
    outcome, cause = publishing.try_release(
        warehouse, 1, inputs.loans(), inputs.daily_rates()
    )
    assert outcome == publishing.CHECK_FAILED and "row_count = loans" in cause
    assert not any(map(warehouse.has, [*publishing.CONTROL_COLUMNS, "rpt_loan_grain"]))
    assert not any(
        list_data_files(warehouse.path(report))
        for report in ("rpt_fx_coverage", "rpt_loan_sample")
    )


def test_release_without_loans_is_published(spark, tiny_dir, tmp_path, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    empty_inputs = Inputs(spark, write_inputs(tmp_path / "in"))
    loans_df = Inputs(spark, tiny_dir).loans()
    for empty_df in (
        empty_inputs.loans(),
        loans_df.limit(0),
        loans_df.join(loans_df.hint("merge"), "loan_key", "left_anti"),
    ):
        assert (
            publishing.try_release(
                warehouse, 1, empty_df, empty_inputs.daily_rates()
            ).outcome
            == publishing.PUBLISHED
        )
        assert rows(warehouse.read("rpt_loan_grain")) == [(0, 0, True)]


def test_quality_checks_read_stored_tables(spark, tmp_path, warehouse_dir):
    records = [
        make_labour_row("2020-01", 5),
        make_labour_row("2020-01", 5),
        make_labour_row("2020-02", None),
    ]
    data_dir = write_inputs(tmp_path / "in", stat_files=[make_stat_file(1, records)])
    audit_df = builds.audit_stored_tables(spark, data_dir, warehouse_dir)
    obs_value_filter = "table_name LIKE '%labour_force' AND column_name = 'obs_value'"
    tables = ("raw_labour_force", "stg_labour_force")
    assert rows(audit_df.filter(obs_value_filter)) == [
        (table, "obs_value", 1, 1, 3, 1) for table in tables
    ]
    profile_df = quality.profile_raw_tables(spark, data_dir, warehouse_dir)
    assert rows(profile_df.filter(obs_value_filter)) == [
        ("raw_labour_force", "obs_value", 1, 1)
    ]
    assert rows(quality.check_staged_duplicates(spark, data_dir, warehouse_dir))[
        -1
    ] == ("labour_force", 3, 2, 1)


def test_quarantine_stores_every_loan_once(spark, tiny_dir, warehouse_dir):
    credit.loan_quarantine(spark, tiny_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    stored_df = warehouse.read("stg_valid_loans").union(
        warehouse.read("stg_quarantined_loans").drop("reasons")
    )
    assert_tables_equal(stored_df, spark.read.parquet(f"{tiny_dir}/loans.parquet"))


def test_loan_upsert_rewrites_only_affected_year_partitions(
    spark, tmp_path, warehouse_dir
):
    loans = [make_loan(1, "2014-01-01"), make_loan(2, "2015-01-01"), make_loan(3, None)]
    updates = [update(10, 5, 2, "2016-01-01", 7), update(11, 5, 4, "2016-01-01", 8)]
    data_dir = write_inputs(
        tmp_path / "in",
        loans=loans,
        loan_updates=updates,
        fx_daily=[make_fx_rate("2016-01-04", 0.5)],
    )
    warehouse = Warehouse(spark, warehouse_dir)
    builds.unconverted_loans(spark, data_dir, warehouse_dir)
    unaffected_files = warehouse.read(layers.LOAN_FACT, [0, 2014]).inputFiles()
    merges.loan_fact_upsert(spark, data_dir, warehouse_dir)

    write_rows(
        tmp_path / "in",
        "loan_updates",
        [update(12, 4, 2, amount=1), update(13, 6, 4, "2016-01-01", 9)],
    )
    merged_df = merges.loan_fact_upsert(spark, data_dir, warehouse_dir)
    assert rows(merged_df.select("loan_key", "loan_amount_aud", "change_type")) == [
        (1, None, "untouched"),
        (2, 14, "updated"),
        (3, None, "untouched"),
        (4, 18, "inserted"),
    ]
    assert unaffected_files and set(unaffected_files) <= set(
        warehouse.read(layers.LOAN_FACT).inputFiles()
    )
    assert spark.table(warehouse.sql_name(layers.LOAN_FACT)).count() == 4
    total_rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in list_data_files(warehouse.path(layers.LOAN_FACT))
    )
    assert total_rows_written == 3 + 2 + 2


def test_upsert_that_would_drop_loans_leaves_fact_unchanged(
    spark, tiny_dir, warehouse_dir, monkeypatch
):
    monkeypatch.setattr(
        "lendmart.operators.loans.replace_loans",
        lambda stored_df, _: stored_df.limit(1),
    )
    with pytest.raises(QualityError, match="rewritten"):
        merges.loan_fact_upsert(spark, tiny_dir, warehouse_dir)
    fact_df = Warehouse(spark, warehouse_dir).read(layers.LOAN_FACT)
    assert_tables_equal(
        fact_df.select(layers.FACT_COLUMNS), compute_expected(tiny_dir, "loans_in_aud")
    )


def test_fx_backfill_leaves_other_loans_unchanged(spark, tmp_path, warehouse_dir):
    loans = [
        make_loan(key, month)
        for key, month in enumerate(
            ["2015-01-01", "2015-02-01", "2015-03-01", "2015-03-15"]
        )
    ]
    report_cells = make_sheet_cells(
        1,
        {
            0: ["Series ID", "FXRUSD"],
            **{month: [date(2015, month, 2), 0.25] for month in (1, 2, 3)},
        },
    )
    rates = [make_fx_rate("2015-01-02", 0.5), make_fx_rate("2015-02-02", None)]
    data_dir = write_inputs(
        tmp_path / "in", loans=loans, fx_daily=rates, sheet_cells=report_cells
    )
    warehouse = Warehouse(spark, warehouse_dir)
    builds.unconverted_loans(spark, data_dir, warehouse_dir)
    unaffected_rows = rows(warehouse.read(layers.LOAN_FACT).filter("loan_key <> 2"))

    converted_df = merges.fx_backfill(spark, data_dir, warehouse_dir)
    assert rows(converted_df.select("loan_key", "loan_amount_aud")) == [
        (2, Decimal(4000))
    ]
    assert (
        rows(warehouse.read(layers.LOAN_FACT).filter("loan_key <> 2"))
        == unaffected_rows
    )


@pytest.fixture
def late_month(tmp_path):
    """Write inputs where the March FX rate (0.25) is only available from a spreadsheet report.

    The updates correct one of the two March loans and move a third loan from May to March.
    """
    return write_inputs(
        tmp_path / "in",
        loans=[make_loan(1), make_loan(2), make_loan(3, "2015-05-01")],
        loan_updates=[update(10, 1, 2, amount=500), update(11, 1, 3, amount=100)],
        sheet_cells=make_sheet_cells(
            1, {0: ["Series ID", "FXRUSD"], 1: [date(2015, 3, 2), 0.25]}
        ),
        raw_labour_force=[
            make_labour_row("2015-03", 6),
            make_labour_row("2015-03", 60, "Participation rate"),
        ],
        stat_files=[
            make_stat_file(
                1,
                [
                    make_labour_row("2015-03", 5),
                    make_labour_row("2015-03", None, "Participation rate"),
                ],
                day=9,
            )
        ],
    )


def test_later_merges_preserve_backfilled_rates(spark, late_month, warehouse_dir):
    for job in (
        merges.fx_backfill,
        builds.build_marts,
        merges.loan_fact_upsert,
        merges.portfolio_incremental_refresh,
    ):
        job(spark, late_month, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    mart_df = warehouse.read(layers.PORTFOLIO_MART).drop("mart_loaded_at")
    assert rows(
        mart_df.select(
            "loan_count", "total_loan_amount_aud", "missing_exchange_rate_count"
        )
    ) == [(3, 6400, 0)]
    assert_tables_equal(
        mart_df, marts.portfolio_from_fact(warehouse.read(layers.LOAN_FACT))
    )


def test_refresh_is_order_independent_and_ignores_stale_files(
    spark, late_month, warehouse_dir
):
    builds.build_marts(spark, late_month, warehouse_dir)
    merges.loan_fact_upsert(spark, late_month, warehouse_dir)
    stale_file = make_stat_file(
        2,
        [
            make_labour_row("2015-03", 7),
            make_labour_row("2015-03", 70, "Participation rate"),
        ],
        day=1,
    )
    for _ in range(2):
        mart_df = merges.refresh_warehouse(spark, late_month, warehouse_dir)
        metrics_df = mart_df.select(
            "issue_month",
            "total_loan_amount_aud",
            "unemployment_rate",
            "participation_rate",
        )
        assert rows(metrics_df) == [(date(2015, 3, 1), 6400, 5, None)]
        write_rows(Path(late_month), "stat_files", [stale_file])


def test_refresh_aggregates_fact_once_for_mart_and_checks(
    spark, late_month, warehouse_dir, monkeypatch
):
    builds.build_marts(spark, late_month, warehouse_dir)
    aggregate_spy = Mock(wraps=marts.portfolio_from_fact)
    require_spy = Mock(wraps=require)
    monkeypatch.setattr(marts, "portfolio_from_fact", aggregate_spy)
    monkeypatch.setattr("lendmart.operators.quality.require", require_spy)
    merges.refresh_warehouse(spark, late_month, warehouse_dir)
    assert aggregate_spy.call_count == 1
    checks = (call.args for call in require_spy.call_args_list)
    checks_scanning_fact = {
        condition
        for report_df, condition in checks
        if layers.LOAN_FACT in " ".join(report_df.inputFiles())
    }
    assert checks_scanning_fact == {"stored + added = rewritten", "row_count = loans"}


@pytest.mark.parametrize(
    "column, value, failed_check",
    [
        ("usd_to_aud", "3", "lowest_rate"),
        ("usd_to_aud", "NULL", "lowest_rate"),
        ("fx_match_status", f"'{fx.RATE_MISSING}'", "lowest_rate"),
        ("loan_amount_aud", "1", "mart_matches_fact"),
        ("loan_key", "1", "row_count = loans"),
    ],
)
def test_refresh_detects_corruption_in_month_without_updates(
    spark, tmp_path, warehouse_dir, column, value, failed_check
):
    data_dir = write_inputs(
        tmp_path / "in",
        loans=[make_loan(1), make_loan(2)],
        fx_daily=[make_fx_rate("2015-03-02", 0.5)],
    )
    builds.build_marts(spark, data_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    # Deliberately corrupt one stored loan.
    corrupted_df = warehouse.read(layers.LOAN_FACT).withColumn(
        column, expr(f"if(loan_key = 2, {value}, {column})")
    )
    warehouse.publish(layers.LOAN_FACT, corrupted_df, layers.FACT_PARTITION)
    with pytest.raises(QualityError, match=failed_check):
        merges.refresh_warehouse(spark, data_dir, warehouse_dir)


def test_incremental_refresh_is_idempotent(spark, tiny_dir, warehouse_dir):
    expected = compute_expected(tiny_dir, "portfolio_incremental_refresh")
    for _ in range(2):
        merges.portfolio_incremental_refresh(spark, tiny_dir, warehouse_dir)
        stored_df = (
            Warehouse(spark, warehouse_dir)
            .read(layers.PORTFOLIO_MART)
            .drop("mart_loaded_at")
        )
        assert_tables_equal(stored_df, expected.select(stored_df.columns))
