"""Tests that large-data code paths return the same results and that query plans avoid unnecessary data movement."""

import contextlib
import io
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from lendmart.datasets import TURNOVER_CHANGE
from lendmart.models.comovement import find_comovement_groups
from lendmart.operators import credit, skew
from lendmart.operators import sheets as cleaning
from lendmart.operators.components import find_connected_components
from lendmart.operators.ranking import with_exclusive_running_total
from lendmart.plans import credit as credit_plans
from lendmart.plans import economy as economy_plans
from lendmart.plans import files, merges, portfolio, quality, sheets, statistics
from lendmart.plans.inputs import Inputs
from lendmart.sources import workbooks
from lendmart.sources.storage import checkpoint
from tests import odd_rows
from tests.made_up import make_labour_row, format_period, make_stat_file, update
from tests.support import (
    assert_tables_equal,
    compute_expected,
    read_rows,
    rows,
    write_inputs,
)


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", get_query_plan(df), re.MULTILINE))


def test_range_partitioned_running_total_matches_global_window(split_spark):
    df = split_spark.range(1000).selectExpr("id % 3 AS tie", "id", "id % 7 AS weight")
    expected_df = df.selectExpr(
        "*", "sum(weight) OVER (ORDER BY tie, id) - weight AS total_before"
    )
    assert_tables_equal(
        with_exclusive_running_total(df, ["tie", "id"], col("weight")), expected_df
    )


def test_deciles_when_tied_ratios_span_partitions(split_spark, tiny_dir, tmp_path):
    data_dir = write_inputs(
        tmp_path, loans=odd_rows.LOANS + read_rows(tiny_dir, "loans")
    )
    deciles_df = credit.risk_backtest(Inputs(split_spark, data_dir).loans())
    assert_tables_equal(
        deciles_df, compute_expected(data_dir, "risk_estimate_backtest")
    )


def test_reconciliation_with_rate_table_too_large_to_broadcast(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ENTRIES", 0)
    assert_tables_equal(
        sheets.rate_reconciliation(spark, small_dir),
        compute_expected(small_dir, "rate_reconciliation"),
    )


def test_upsert_with_feed_too_large_to_broadcast(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr("lendmart.jobs.merges.MAX_BROADCAST_UPDATES", 0)
    assert_tables_equal(
        merges.loan_fact_upsert(spark, tiny_dir),
        compute_expected(tiny_dir, "loan_fact_upsert"),
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(7).sample(range(300), 300)
    edges = [("chain", max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [("hub", 999, n) for n in range(5, 50)]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "scope string, node int, parent int"), ["scope"]
    )
    expected = [("chain", node, 0) for node in range(1, 300)] + [
        ("hub", node, 5) for node in [*range(6, 50), 999]
    ]
    assert rows(components_df) == expected


def test_series_constant_over_overlapping_months_are_not_grouped(spark):
    noise = np.random.default_rng(8).normal(size=90).tolist()
    series = {
        "a": {month: 0.1 if month < 30 else noise[month] for month in range(90)},
        "b": {
            month: 0.7 if month < 30 else noise[month - 60]
            for month in [*range(30), *range(90, 150)]
        },
        "c": {month: 2 * noise[month] for month in range(66, 90)},
        "d": {month: noise[month] for month in range(67, 90)},
    }
    records = [
        ("R", name, month, value)
        for name, points in series.items()
        for month, value in points.items()
    ]
    df = spark.createDataFrame(
        records, "region_code string, industry_code string, month int, value double"
    )
    groups = [row[1:] for row in rows(find_comovement_groups(df))]
    assert groups == [("a", "a", 2), ("b", "b", 1), ("c", "a", 2), ("d", "d", 1)]


def test_skewed_key_join_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(30_000).selectExpr("id", "if(id % 10 > 0, -1, id) AS key")
    result_df = skew.with_group_aggregates(
        df, ["key"], "id", F.count("*").alias("size")
    )
    assert rows(result_df.groupBy("size").count()) == [(1, 3000), (27_000, 27_000)]
    assert (
        max(count for _, count in rows(result_df.groupBy(spark_partition_id()).count()))
        < 6000
    )


@pytest.fixture
def many_observations(tmp_path, monkeypatch) -> str:
    """Write far more observation keys than ROWS_PER_TASK, with two values each, plus a hot key with most of the rows."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    uniform_rows = [
        make_labour_row(format_period(i % 12), value, region=f"R{i // 12}")
        for i in range(2400)
        for value in (i, -1)
    ]
    skewed_rows = [
        make_labour_row(None, i % 900 or None, region=None) for i in range(6000)
    ]
    stat_files = [
        make_stat_file(
            1,
            [
                make_labour_row(format_period(0), 7, region="R0"),
                make_labour_row(format_period(1), None, region="R0"),
            ],
        )
    ]
    return write_inputs(
        tmp_path, raw_labour_force=uniform_rows + skewed_rows, stat_files=stat_files
    )


def get_max_group_size(df, group_col) -> int:
    return max(count for _, count in rows(df.groupBy(group_col).count()))


def test_skewed_key_aggregation_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2000)
    df = spark.range(30_000, numPartitions=15).selectExpr(
        "if(id % 10 > 0, NULL, id) AS key"
    )

    def count_rows_and_tasks(input_df):
        tagged_df = input_df.withColumn("task", spark_partition_id())
        return tagged_df.groupBy("key").agg(
            F.count("*").alias("size"), count_distinct("task").alias("tasks")
        )

    counts_df = skew.reduce_groups(df, ["key"], count_rows_and_tasks)
    assert rows(counts_df.groupBy("size", "tasks").count()) == [
        (1, 1, 3000),
        (27_000, 15, 1),
    ]
    assert skew.reduce_groups(df.limit(0), ["key"], count_rows_and_tasks).isEmpty()


@pytest.mark.parametrize(
    "query", [statistics.stage_labour_force, statistics.dim_business_turnover]
)
def test_type_casting_does_not_shuffle(spark, tiny_dir, query):
    assert count_shuffles(query(spark, tiny_dir)) == 0


def test_fx_conversion_shuffles_only_rates(spark, tiny_dir):
    fact_df = portfolio.loans_in_aud(spark, tiny_dir)
    assert count_shuffles(fact_df) == 1 and "BroadcastHashJoin" in get_query_plan(
        fact_df
    )


def test_macro_mart_pushes_down_national_filter_and_prunes_columns(spark, tiny_dir):
    plan = get_query_plan(economy_plans.macro_context_monthly(spark, tiny_dir))
    assert plan.count("EqualTo(region_2,Australia)") == 2 and "obs_comment" not in plan


def test_loan_sample_pushes_down_key_filter(spark, tiny_dir):
    assert "PushedFilters: [In(loan_key" in get_query_plan(
        quality.sample_enriched_loans(spark, tiny_dir)
    )


def test_top_risk_loans_applies_partial_limit_before_shuffle(spark, tiny_dir):
    assert "10, Partial" in get_query_plan(credit_plans.top_risk_loans(spark, tiny_dir))


@pytest.mark.parametrize(
    "query", [files.csv_raw_load, sheets.sheet_clean, statistics.series_outliers]
)
def test_cleaning_avoids_python_udfs_and_cross_joins(spark, tiny_dir, query):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop",
        get_query_plan(query(spark, tiny_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [sheets.sheet_clean, sheets.sheet_to_wide, credit_plans.profile_track_record],
)
def test_unbounded_join_inputs_are_not_broadcast(spark, tiny_dir, query):
    assert "Broadcast" not in get_query_plan(query(spark, tiny_dir))


def test_cleaning_scans_cells_once(spark, tiny_dir):
    cleaned_df = sheets.sheet_clean(spark, tiny_dir)
    cleaned_df.collect()
    assert (
        get_query_plan(cleaned_df)
        .partition("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 1
    )


def test_duplicate_check_shuffles_only_row_hashes(spark, tiny_dir):
    plan = get_query_plan(quality.check_staged_duplicates(spark, tiny_dir))
    assert max(map(int, re.findall(r"\(\d+\) Exchange\nInput \[(\d+)\]", plan))) == 3


def test_reading_inputs_does_not_change_session_config(spark, tiny_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.files.openCostInBytes")
    original_conf = session.conf.getAll
    Inputs(session, tiny_dir).loans()
    assert session.conf.getAll == original_conf


def test_workbook_cleaning_does_not_shuffle_individual_cells(spark, tiny_dir):
    decoded_df = checkpoint(
        cleaning.with_parsed_cells(
            workbooks.decode(Inputs(spark, tiny_dir).workbooks())
        )
    )
    plan = get_query_plan(cleaning.clean_parsed_rows(workbooks.rows(decoded_df)))
    assert len(re.findall(r"\) Exchange\nInput .*\bcells#", plan)) == 1
    assert not re.search(r"hashpartitioning\(.*row_idx", plan)


def test_track_records_are_aggregated_once_per_profile_and_month(spark, tiny_dir):
    plan = get_query_plan(credit_plans.profile_track_record(spark, tiny_dir))
    assert set(re.findall(r"Keys \[(\d+)\]", plan)) == {"2"}


def simulate_executor_loss(spark) -> None:
    """Drop all cached blocks and shuffle outputs to simulate losing the executor that held them."""
    java_context = spark.sparkContext._jsc
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
