"""Tests that validate fitted models against brute-force results, synthetic patterns and held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from lendmart.models import segments
from lendmart.operators.credit import COMPLETE_APPLICATION
from lendmart.plans import credit, economy
from lendmart.schemas import INPUT_SCHEMAS
from tests.made_up import make_labour_row, make_loan, format_period, make_turnover_row
from tests.support import (
    assert_tables_equal,
    run_duckdb_query,
    read_rows,
    rows,
    write_inputs,
)

SEASONAL_PATTERN = np.array([3, 1, -2, -4, 0, 2, 5, 1, -1, -3, -2, 0])


def compute_auc(scores: pd.Series, is_default: pd.Series) -> float:
    n_defaults = is_default.sum()
    return (scores.rank()[is_default].sum() - n_defaults * (n_defaults + 1) / 2) / (
        n_defaults * (len(scores) - n_defaults)
    )


def test_segments_are_compact_and_deterministic(spark, small_dir):
    segments_df = credit.loan_segments(spark, small_dir)
    loans_df = spark.read.parquet(f"{small_dir}/loans.parquet")
    assert_tables_equal(segments_df, segments.segment_loans(loans_df.repartition(5)))

    features_sql = "fico_score, debt_to_income_ratio::DOUBLE, ln(annual_income_usd), ln(loan_amount_usd)"
    complete_loans = run_duckdb_query(
        small_dir,
        f"SELECT loan_key, {features_sql} FROM loans WHERE {COMPLETE_APPLICATION}",
    )
    features = complete_loans.to_pandas().set_index("loan_key")
    features = (features - features.mean()) / features.std(ddof=0)
    labels = segments_df.toPandas().set_index("loan_key").segment
    assert len(labels) == loans_df.count() and set(labels.dropna().index) == set(
        features.index
    )

    labels = labels[features.index].astype(int)
    centroids = features.groupby(labels).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4, 5]
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (
        distances[np.arange(len(features)), labels].sum()
        <= 0.55 * (features.to_numpy() ** 2).sum()
    )


def test_no_segment_is_empty_when_most_loans_have_identical_features(spark):
    loans = [
        make_loan(key, amount=1000 + max(key, 0) ** 3) for key in range(-300, 30)
    ] + [make_loan(99, fico_score=9999)]
    segment_by_key = dict(
        rows(
            segments.segment_loans(spark.createDataFrame(loans, INPUT_SCHEMAS["loans"]))
        )
    )
    assert (
        set(segment_by_key.values()) == {0, 1, 2, 3, 4, 5, None}
        and segment_by_key[99] is None
    )
    assert len({segment_by_key[key] for key in range(-300, 1)}) == 1


def test_default_model_outperforms_fico_on_holdout_loans(spark, small_dir, tmp_path):
    scores_df = credit.default_model_scores(spark, small_dir)
    holdout = run_duckdb_query(
        small_dir,
        "SELECT loan_key, fico_score FROM loans WHERE issue_month >= '2017-01-01'",
    ).to_pandas()
    scored = scores_df.toPandas().merge(
        holdout, on="loan_key", how="outer", validate="1:1"
    )
    assert scored.default_probability.between(0, 1).all() and len(scored) == len(
        holdout
    )

    eval_set = scored[
        scored.default_flag.isin([0, 1]) & scored.fico_score.between(300, 850)
    ]
    is_default = eval_set.default_flag == 1
    assert (
        compute_auc(eval_set.default_probability, is_default)
        >= compute_auc(-eval_set.fico_score, is_default) + 0.02
    )
    assert eval_set.default_probability.mean() == pytest.approx(
        is_default.mean(), abs=0.06
    )

    holdout_keys = set(holdout.loan_key)
    loans = read_rows(small_dir, "loans")
    relabelled_loans = [
        row | {"default_flag": 1} if row["loan_key"] in holdout_keys else row
        for row in loans
    ]
    rescored_df = credit.default_model_scores(
        spark, write_inputs(tmp_path, loans=relabelled_loans)
    )
    assert_tables_equal(
        rescored_df.drop("default_flag"), scores_df.drop("default_flag")
    )


@pytest.mark.parametrize(
    "flags, probability",
    [([], None), ([0, 0], 0), ([0, 1], pytest.approx(0.5, abs=0.01))],
)
def test_default_model_handles_degenerate_training_data(
    spark, tmp_path, flags, probability
):
    training_loans = [
        make_loan(key, default_flag=flag, loan_purpose_key=None)
        for key, flag in enumerate(flags)
    ]
    data_dir = write_inputs(
        tmp_path,
        loans=[*training_loans, {"loan_key": 9, "issue_month": date(2018, 1, 1)}],
    )
    assert (
        credit.default_model_scores(spark, data_dir).first().default_probability
        == probability
    )


def test_macro_model_handles_perfect_separation(spark, tmp_path):
    separable_loans = [
        make_loan(key, fico_score=600 + 20 * key, default_flag=int(key < 3))
        for key in range(6)
    ]
    data_dir = write_inputs(
        tmp_path,
        loans=separable_loans,
        raw_labour_force=[make_labour_row("2015-03", 5)],
    )
    assert [
        row.loan_count for row in credit.default_macro_model(spark, data_dir).collect()
    ] == [6] * 5


def test_forecast_fits_trend_and_seasonality_ignoring_outliers_and_future_data(
    spark, tmp_path
):
    true_values = {
        month: 100 + month / 2 + SEASONAL_PATTERN[month % 12]
        for month in range(150, 246)
    }
    corrupted_values = (
        true_values | {233: true_values[233] * 10} | dict.fromkeys(range(234, 246), -1)
    )
    records = [
        make_labour_row(format_period(month), value)
        for month, value in corrupted_values.items()
    ]
    data_dir = write_inputs(tmp_path, raw_labour_force=records)
    forecasts = [row[-1] for row in rows(economy.indicator_forecast(spark, data_dir))]
    assert forecasts == pytest.approx(
        [true_values[month] for month in range(234, 246)], abs=0.5
    )


def test_seasonal_adjustment_removes_synthetic_seasonality(spark, tmp_path):
    unadjusted = {"tsest": "O", "adjustment_type": "Original"}
    months = [month for month in range(96) if month != 40]
    data_dir = write_inputs(
        tmp_path,
        raw_labour_force=[
            *(
                make_labour_row(
                    format_period(m),
                    200 * 1.002**m * np.exp(SEASONAL_PATTERN[m % 12] / 50),
                    **unadjusted,
                )
                for m in months
            ),
            *(
                make_labour_row(format_period(m), 5, region="SHORT", **unadjusted)
                for m in range(10)
            ),
            *(
                make_labour_row(format_period(m), 5, region="TWIN", **overrides)
                for m in months
                for overrides in (unadjusted, {})
            ),
        ],
        raw_business_turnover=[
            make_turnover_row(
                format_period(m), SEASONAL_PATTERN[m % 12] - m / 10, **unadjusted
            )
            for m in months
        ],
    )
    result = (
        economy.seasonal_adjustment(spark, data_dir)
        .toPandas()
        .sort_values("period_month")
    )
    adjusted = {
        method: list(series.adjusted_value)
        for method, series in result.groupby("method")
    }
    assert adjusted["multiplicative"] == pytest.approx(
        [200 * 1.002**m for m in months], rel=1e-3
    )
    assert adjusted["additive"] == pytest.approx([-m / 10 for m in months], abs=0.05)
    assert len(adjusted["too_short"]) == 10 and np.isnan(adjusted["too_short"]).all()


def test_forecasts_are_finite_for_edge_case_series(spark, tmp_path):
    histories = {
        "FLAT": dict.fromkeys(range(200, 234), 0),
        "SPARSE": {month: month for month in range(0, 234, 9)},
        "HUGE": {month: f"{(-1) ** month * 9}e27" for month in range(200, 234)},
        "SHORT": dict.fromkeys(range(211, 240), 1),
    }
    records = [
        make_labour_row(format_period(m), value, region=name)
        for name, series in histories.items()
        for m, value in series.items()
    ]
    result = economy.indicator_forecast(
        spark, write_inputs(tmp_path, raw_labour_force=records)
    ).toPandas()
    assert len(result) == 36 and np.isfinite(result.forecast).all()
    assert not result.series_key.str.contains("SHORT").any()
