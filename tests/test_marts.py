"""Edge-case tests for currency conversion, marts and profiling, using hand-computed expected rows."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from lendmart.operators import profiling
from lendmart.operators.fx import RATE_FOUND, RATE_MISSING
from lendmart.plans import economy, portfolio, statistics
from tests.made_up import (
    make_labour_row,
    make_loan,
    make_fx_rate,
    make_structure_row,
    make_turnover_row,
)
from tests.support import rows, write_inputs


def test_monthly_rate_is_inverted_after_averaging(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        fx_daily=[make_fx_rate("2015-03-02", 0.5), make_fx_rate("2015-03-03", 1.0)],
    )
    assert rows(portfolio.fx_monthly_rate(spark, data_dir)) == [
        (date(2015, 3, 1), 0.75, Decimal("1.3333333333"))
    ]


def test_missing_rate_has_no_fallback(spark, tmp_path):
    months = ["2015-03-01", "2015-04-01", "2015-03-15", "2015-05-01", None]
    rates = [make_fx_rate("2015-03-02", 0.5), make_fx_rate("2015-04-02", None)]
    data_dir = write_inputs(
        tmp_path,
        loans=[make_loan(*key_and_month) for key_and_month in enumerate(months)],
        fx_daily=rates,
    )
    fact_df = portfolio.loans_in_aud(spark, data_dir).select(
        "loan_key", "loan_amount_aud", "fx_match_status"
    )
    assert [row[1:] for row in rows(fact_df)] == [
        (2000, RATE_FOUND),
        (None, RATE_FOUND),
        *[(None, RATE_MISSING)] * 3,
    ]


@pytest.mark.parametrize(
    "query",
    [portfolio.stage_fx_rates, portfolio.fx_monthly_rate, portfolio.loans_in_aud],
)
def test_zero_rate_raises_with_ansi_mode_disabled(spark, tmp_path, query):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", False)
    data_dir = write_inputs(
        tmp_path,
        loans=[make_loan(1)],
        fx_daily=[make_fx_rate("2015-03-02", 0), make_fx_rate("2015-03-03", 1)],
    )
    with pytest.raises(SparkRuntimeException, match="rate of zero"):
        query(session, data_dir).collect()


def test_month_without_rate_has_null_totals_and_invalid_flags_are_unclassified(
    spark, tmp_path
):
    data_dir = write_inputs(
        tmp_path,
        loans=[
            make_loan(key, default_flag=flag)
            for key, flag in enumerate([1, 0, None, 2])
        ],
    )
    month = portfolio.portfolio_monthly(spark, data_dir).first()
    assert (month.loan_count, month.bad_loan_count, month.good_loan_count) == (4, 1, 1)
    assert (month.missing_exchange_rate_count, month.total_loan_amount_aud) == (4, None)


def test_indicators_are_aggregated_and_joined_by_month(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        loans=[make_loan(1, "2015-03-01"), make_loan(2, "2015-04-01")],
        raw_business_turnover=[
            make_turnover_row("2015-03", 100),
            make_turnover_row("2015-03", 110, industry="D02"),
            make_turnover_row("?", 1),
        ],
        raw_labour_force=[
            make_labour_row("2015-03", 5),
            make_labour_row("2015-03", 12, age="Y"),
            make_labour_row("2016-03", 6),
            make_labour_row("?", 2),
        ],
    )
    indicators = ["business_turnover_index", "unemployment_rate"]
    assert rows(
        economy.macro_context_monthly(spark, data_dir).select(
            "period_month", *indicators
        )
    ) == [
        (None, 1, None),
        (None, None, 2),
        (date(2015, 3, 1), 105, 12),
        (date(2016, 3, 1), None, 6),
    ]
    joined_df = portfolio.portfolio_with_macro(spark, data_dir).select(
        "issue_month", *indicators
    )
    assert rows(joined_df) == [
        (date(2015, 3, 1), 105, 12),
        (date(2015, 4, 1), None, None),
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_regional_values_are_scaled_by_unit_multiplier(spark, tmp_path, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    values = {"2015-01": "0", "2015-02": "1.005"}
    records = [
        make_labour_row(month, value, "Employed persons", unit_mult="3")
        for month, value in values.items()
    ]
    mart_df = economy.regional_labour_mart(
        session, write_inputs(tmp_path, raw_labour_force=records)
    )
    assert rows(mart_df.select("employed_persons")) == [(0,), (1005,)]


def test_monthly_row_in_annual_dataset_has_null_year(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        raw_business_structure=[make_structure_row("2019-03", 1, frequency="M")],
    )
    staged_df = statistics.stage_business_structure(spark, data_dir)
    assert rows(staged_df.select("period_year", "period_month")) == [(None, 3)]


def test_profile_counts_nulls_and_empty_strings_as_blank(spark):
    df = spark.createDataFrame(
        [("",), (" ",), (None,), ("x",), ("x",)], ["odd `name`."]
    )
    assert rows(profiling.profile_columns(df)) == [("odd `name`.", 3, 2)]


def test_duplicate_counts_are_null_safe_and_ignore_audit_timestamps(spark):
    df = spark.range(3).selectExpr(
        "'x' AS a", "string(NULL) AS b", "timestamp_seconds(id) AS staged_at"
    )
    assert rows(profiling.duplicate_counts(df)) == [(3, 1, 2)]


def test_duplicate_counts_respect_column_boundaries_and_null_positions(spark):
    distinct_rows = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        ("ab", "c"),
        ("a", "bc"),
        ("", ""),
        (None, None),
    ]
    assert rows(
        profiling.duplicate_counts(
            spark.createDataFrame(distinct_rows, "a string, b string")
        )
    ) == [(8, 8, 0)]
