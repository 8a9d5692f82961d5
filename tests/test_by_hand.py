"""Test against hand-calculated results for small synthetic inputs with ties, nulls and gaps."""

import math
from datetime import date
from decimal import Decimal

import pytest

from lendmart.operators import quality as checks
from lendmart.plans import (
    credit,
    economy,
    files,
    merges,
    portfolio,
    quality,
    sheets,
    statistics,
)
from lendmart.sources.warehouse import Warehouse
from tests.made_up import (
    make_labour_row,
    make_loan,
    make_timestamp,
    format_period,
    make_fx_rate,
    make_sheet_cells,
    make_stat_file,
    make_structure_row,
    make_turnover_row,
    update,
)
from tests.support import rows, write_inputs

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2015, month, 1) for month in range(1, 6))
UNEMPLOYMENT_SERIES = ("labour_force", "Ur|P|ALL|S|AUS|M")


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_inputs(tmp_path / "in", **tables))


def assert_rows(result, expected):
    assert rows(result) == [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in expected
    ]


def test_sheet_headers(run):
    with_marker = make_sheet_cells(
        1,
        {
            2: ["\tSERIES ID ", " a ", "a", "A", "nan", None, "a_2"],
            3: ["Series ID", "later"],
        },
    )
    without_marker = make_sheet_cells(2, {10: ["x", "rate_date"], 11: [1, 2, 3]})
    too_short = make_sheet_cells(3, {9: ["x"]})
    names = ["rate_date", "a", "a_2", "A", "col_4", "col_5", "a_2_2"]
    assert rows(
        run(sheets.sheet_headers, sheet_cells=with_marker + without_marker + too_short)
    ) == [
        *((1, i, 2, True, name) for i, name in enumerate(names)),
        *(
            (2, i, 10, False, name)
            for i, name in enumerate(["rate_date", "rate_date_2", "col_2"])
        ),
    ]


def test_iso_date_parsing_drops_time_component(run):
    texts = [
        "Series ID",
        *(
            f"2014-01-02{time}"
            for time in ("T103000", "T10", " 1030Z", " 9:30", " note")
        ),
    ]
    cells = make_sheet_cells(1, {i: [text] for i, text in enumerate(texts)})
    assert [row[2] for row in rows(run(sheets.sheet_data_rows, sheet_cells=cells))] == [
        date(2014, 1, 2)
    ] * 4 + [None]


def test_observation_conflicts(run):
    values_by_month = {
        "2015-01": ["7", "7.0", "np"],
        "2015-02": [1, 1, 2, None],
        None: [3, "-4e0"],
    }
    records = [
        make_labour_row(month, value)
        for month, values in values_by_month.items()
        for value in values
    ]
    assert rows(run(statistics.observation_conflicts, raw_labour_force=records)) == [
        (*UNEMPLOYMENT_SERIES, None, 2, 2, -4, 3),
        (*UNEMPLOYMENT_SERIES, "2015-02", 3, 2, 1, 2),
    ]


def test_series_coverage(run):
    observations = [
        ("2014-11", 1),
        ("2015-01", 1),
        ("2015-02", "np"),
        ("2015-3", 1),
        ("2015-05", 8),
        ("2015-05", 9),
    ]
    result = run(
        statistics.series_coverage,
        raw_labour_force=[
            make_labour_row(*obs) for obs in [*observations, ("2015-06", None)]
        ],
    )
    assert rows(result) == [
        (*UNEMPLOYMENT_SERIES, date(2014, 11, 1), MAY, 3, 4, 2, 3, 9)
    ]


def test_code_label_catalog(run):
    pairs = [
        ("X", "b"),
        ("X", "b"),
        ("X", "B"),
        ("X", "B"),
        ("X", ""),
        ("X", None),
        ("Y", None),
        (None, "b"),
    ]
    records = [
        make_labour_row("2015-01", 1, region=code, region_2=label)
        for code, label in pairs
    ]
    assert rows(
        run(quality.code_label_catalog, raw_labour_force=records).where(
            "dimension = 'region'"
        )
    ) == [
        ("labour_force", "region", "X", "B", 3, 6, 4),
        ("labour_force", "region", "Y", None, 0, 1, 1),
    ]


def test_top_labels(run):
    records = [
        make_labour_row("2015-01", 1, region_2=label)
        for label in [*"zzabcdefghi", None, None]
    ]
    result = run(
        quality.top_labels,
        raw_labour_force=records + [make_labour_row("2015-01", None, region_2="i")] * 5,
    )
    assert [row[2:] for row in rows(result.where("dimension = 'region'"))] == [
        (1, "z", 2),
        (2, None, 2),
        *((rank, label, 1) for rank, label in enumerate("abcdefgh", 3)),
    ]


def test_portfolio_rollup(run):
    loans = [
        make_loan(1, amount=100, default_flag=1),
        make_loan(2, "2015-03-15", 10, loan_purpose_key=None),
    ]
    result = run(
        portfolio.portfolio_rollup,
        loans=[*loans, make_loan(3, None, None, default_flag=2)],
        fx_daily=[make_fx_rate("2015-03-02", 0.5)],
    )
    null_purpose = (False, None, 1, 0, 10, None, 0.0)
    null_month = (1, 0, None, None, None)
    overall = (
        null_purpose,
        (False, 1, 2, 1, 100, 200, 1.0),
        (True, None, 3, 1, 110, 200, 0.5),
    )
    expected = [("all", None, *row) for row in overall]
    for grain, start in (("month", MARCH), ("quarter", JANUARY), ("year", JANUARY)):
        expected += [
            (grain, None, False, 1, *null_month),
            (grain, None, True, None, *null_month),
            (grain, start, *null_purpose),
        ]
        expected += [
            (grain, start, False, 1, 1, 1, 100, 200, 1.0),
            (grain, start, True, None, 2, 1, 110, 200, 0.5),
        ]
    assert_rows(result, expected)


def test_portfolio_trends(run):
    loans = [
        make_loan(1, "2014-03-20", 100, default_flag=1),
        make_loan(2, "2015-02-01", 50),
        make_loan(3, amount=150),
        make_loan(4, None),
    ]
    result = run(portfolio.portfolio_trends, loans=loans)
    assert_rows(
        result,
        [
            (date(2014, 3, 1), 1, 100, 100, None, None, 1.0),
            (date(2014, 4, 1), 0, 0, 100, -1.0, None, 1.0),
            *(
                (
                    date(2014 + month // 12, month % 12 + 1, 1),
                    0,
                    0,
                    100,
                    None,
                    None,
                    1.0,
                )
                for month in range(4, 13)
            ),
            (FEBRUARY, 1, 50, 150, None, None, 0.5),
            (MARCH, 1, 150, 300, 2.0, 0.5, 0.0),
        ],
    )


def test_portfolio_multi_currency(run):
    fx_rates = [
        make_fx_rate("2015-03-02", 0.4, aud_to_jpy=100),
        make_fx_rate("2015-03-03", 0.6),
        make_fx_rate("2015-04-01", 1, aud_to_eur=1),
    ]
    loans = [make_loan(1), make_loan(2, "2015-03-15"), make_loan(3, None)]
    result = run(portfolio.portfolio_multi_currency, loans=loans, fx_daily=fx_rates)
    assert result.count() == 2 * 21
    assert_rows(
        result.where("usd_to_currency IS NOT NULL"),
        [(MARCH, "JPY", 1, 1000, 200.0, 200_000.0)],
    )


def test_fx_translation_effect(run):
    loans = [
        make_loan(1, "2014-03-01", 100),
        make_loan(2, amount=150),
        make_loan(3, "2015-03-15"),
    ]
    loans += [make_loan(4, "2014-04-01"), make_loan(5, "2015-04-01")]
    fx_rates = [
        make_fx_rate("2014-03-03", 0.5),
        make_fx_rate("2015-03-02", 0.25),
        make_fx_rate("2015-04-01", 0.25),
    ]
    assert rows(
        run(portfolio.fx_translation_effect, loans=loans, fx_daily=fx_rates)
    ) == [(MARCH, 600, 200, 100, 300)]


def test_fx_rate_sensitivity(run):
    fx_rates = [
        make_fx_rate("2015-03-02", 0.8),
        make_fx_rate("2015-03-03", 0.2),
        make_fx_rate("2015-03-04", 0.5),
        make_fx_rate("2015-03-05", None),
    ]
    result = run(
        portfolio.fx_rate_sensitivity,
        loans=[make_loan(1), make_loan(2, "2015-04-01")],
        fx_daily=fx_rates,
    )
    assert_rows(result, [(MARCH, 1000, 2000, 1250.0, 5000.0, 2000.0)])


def test_fx_coverage_gaps(run):
    loans = [
        make_loan(1, "2015-01-15", 10),
        make_loan(2, "2015-01-01", None),
        make_loan(3, "2015-05-01"),
        make_loan(4, None),
    ]
    fx_rates = [
        make_fx_rate("2015-02-02", None),
        make_fx_rate("2015-03-02", 0.5),
        make_fx_rate("2015-05-04", 0.5),
    ]
    assert rows(run(portfolio.fx_coverage_gaps, loans=loans, fx_daily=fx_rates)) == [
        (JANUARY, FEBRUARY, 2, 1, 2, 10),
        (APRIL, APRIL, 1, 0, 0, None),
    ]


def test_annual_portfolio_with_structure(run):
    counts = [
        make_structure_row("2015", 90),
        make_structure_row("2015", 100),
        make_structure_row("2015", 30, innov_status="Y"),
    ]
    result = run(
        portfolio.annual_portfolio_with_structure,
        loans=[
            make_loan(1, default_flag=1),
            make_loan(2, "2015-04-01"),
            make_loan(3, "2016-01-01", default_flag=None),
            make_loan(4, None),
        ],
        fx_daily=[make_fx_rate("2015-03-02", 0.5)],
        raw_business_structure=[
            *counts,
            make_structure_row("2015", 500, anzsic_2006="D02"),
        ],
    )
    assert_rows(
        result,
        [
            (2015, 2, 2000, 2000, 0.5, 1, 100, 30),
            (2016, 1, 1000, None, None, 0, None, None),
        ],
    )


def test_repeated_loan_ids(run):
    id_amounts = [
        ("a", 5),
        (" A ", 5),
        ("b", None),
        ("B", 7),
        ("b", 1),
        ("c", 3),
        ("c", None),
    ]
    id_amounts += [("é", 1), ("É", 1), (" ", 1), ("", 1)]
    loans = [
        make_loan(key, amount=amount, loan_id=loan_id)
        for key, (loan_id, amount) in enumerate(id_amounts)
    ]
    result = run(credit.repeated_loan_ids, loans=loans)
    assert rows(result) == [
        ("A", 2, 0, 5, False),
        ("B", 3, 2, 8, True),
        ("C", 2, 5, None, True),
    ]


def test_credit_band_performance(run):
    loans = [
        make_loan(
            1, fico_score=719, debt_to_income_ratio=Decimal("29.99"), default_flag=1
        ),
        make_loan(2, "2015-04-01", estimated_revenue_usd=None),
        make_loan(3, fico_score=850, debt_to_income_ratio=Decimal(100), default_flag=2),
        make_loan(4, None, None, fico_score=851, debt_to_income_ratio=Decimal(-1)),
    ]
    assert_rows(
        run(
            credit.credit_band_performance,
            loans=loans,
            fx_daily=[make_fx_rate("2015-03-02", 0.5)],
        ),
        [
            (None, None, None, 1, 0.0, None, None, 70),
            (2015, 700, 20, 2, 0.5, 2000, 2000, 70),
            (2015, 840, 100, 1, None, 1000, 2000, 70),
        ],
    )


def test_population_stability(run):
    loans = [
        make_loan(1, "2014-03-01"),
        make_loan(2, fico_score=9999),
        make_loan(3, "2017-03-01"),
        make_loan(4, None),
    ]
    expected_psi = {
        "annual_income_usd": 0.0,
        "debt_to_income_ratio": 0.0,
        "fico_score": math.log(3),
        "loan_amount_usd": 0.0,
    }
    assert_rows(
        run(credit.population_stability, loans=loans),
        [(2015, feature, 1, 1, psi) for feature, psi in expected_psi.items()],
    )


def test_loan_outcome_migration(run):
    updates = [
        update(1, 5, 1, amount=7),
        update(2, 5, 1, amount=8, default_flag=1),
        update(3, 4, 1),
    ]
    updates += [update(4, 1, 9, None, None, default_flag=None)] * 2
    assert rows(
        run(
            credit.loan_outcome_migration,
            loans=[make_loan(1), make_loan(2)],
            loan_updates=updates,
        )
    ) == [
        (None, "absent", "unresolved", 1, None, None),
        (2015, "good", "bad", 1, 1000, 8),
    ]


def test_profile_concentration(run):
    profile_amounts = [(7, 1500), (7, 2500), (5, 4000), (9, 2000), (9, -50), (None, 99)]
    loans = [
        make_loan(key, amount=amount, borrower_profile_key=profile)
        for key, (profile, amount) in enumerate(profile_amounts)
    ]
    assert_rows(
        run(credit.profile_concentration, loans=[*loans, make_loan(9, "2016-01-01")]),
        [
            (2015, 3, 10_000, 5, 0.4, 1.0, 0.36, 4000 / 30_000),
            (2016, 1, 1000, 1, 1.0, 1.0, 1.0, 0.0),
        ],
    )


def test_score_discrimination(run):
    score_outcomes = [(600, 1), (700, 1), (700, 0), (800, 0), (299, 0), (650, None)]
    loans = [
        make_loan(key, fico_score=score, default_flag=flag)
        for key, (score, flag) in enumerate(score_outcomes)
    ]
    result = run(
        credit.score_discrimination, loans=[*loans, make_loan(9, "2016-01-01")]
    )
    assert_rows(result, [(2015, 2, 2, 3.5 / 4, 0.5), (2016, 0, 1, None, None)])


def test_mix_adjusted_bad_rate(run):
    """Purpose 1 always defaults and is half the portfolio, so each year three same-purpose loans get weight 2/3 and the other 2."""
    month_purposes = [("2015-03-01", purpose) for purpose in (1, 1, 1, 2)] + [
        ("2016-03-01", purpose) for purpose in (1, 2, 2, 2, None)
    ]
    loans = [
        make_loan(key, month, loan_purpose_key=purpose, default_flag=int(purpose == 1))
        for key, (month, purpose) in enumerate(month_purposes)
    ]
    assert_rows(
        run(credit.mix_adjusted_bad_rate, loans=loans),
        [(2015, 4, 0.75, 0.5, 3.0), (2016, 4, 0.25, 0.5, 3.0)],
    )


def test_weighted_turnover_index(run):
    indexes = [
        ("2015-03", 90, "D01"),
        ("2015-03", 110, "D01"),
        ("2015-03", 200, "D02"),
        ("2015-03", 600, "D03"),
    ]
    indexes += [("2012-01", 5, "D01")]
    counts = [
        ("2013", 99, "D01"),
        ("2014", 20, "D01"),
        ("2014", 30, "D01"),
        ("2015", 10, "D02"),
        ("2016", 50, "D03"),
    ]
    result = run(
        economy.weighted_turnover_index,
        raw_business_turnover=[
            make_turnover_row(month, value, industry=code)
            for month, value, code in indexes
        ],
        raw_business_structure=[
            make_structure_row(year, value, anzsic_2006=code)
            for year, value, code in counts
        ],
    )
    assert_rows(
        result,
        [
            ("AUS", date(2012, 1, 1), 1, 5.0, 0, None),
            ("AUS", MARCH, 3, 300.0, 2, 125.0),
        ],
    )


def test_leading_indicator_scan(run):
    """Both series alternate over the same 29 months, so lag 3 inverts the correlation and lag 6 leaves only 23 pairs."""
    loans = [
        make_loan(month, f"{format_period(month)}-01", default_flag=month % 2)
        for month in range(29)
    ]
    records = [
        make_labour_row(format_period(month), 5 + month % 2) for month in range(29)
    ] + [make_labour_row(format_period(1), 0)]
    records += [
        make_labour_row(format_period(month), 5, region="FLAT") for month in range(29)
    ]
    result = run(economy.leading_indicator_scan, loans=loans, raw_labour_force=records)
    assert_rows(
        result,
        [(*UNEMPLOYMENT_SERIES, 0, 29, 1.0), (*UNEMPLOYMENT_SERIES, 3, 26, -1.0)],
    )


def test_injected_defects_fail_reconciliation_and_grain_checks(spark):
    staged = spark.sql("SELECT explode(array(1, NULL)) AS obs_value")
    assert rows(checks.reconcile_layers(spark.range(3), staged, staged)) == [
        (3, 2, 1, 2, False, False)
    ]
    loans = spark.sql(
        "SELECT * FROM VALUES (1, DATE '2015-03-15'), (2, NULL) AS book(loan_key, issue_month)"
    )
    assert rows(checks.grain_report(loans, loans.union(loans))) == [
        (2, 4, 2, False, 1, 1, False)
    ]
    assert rows(checks.grain_report(loans, loans.selectExpr("1 AS loan_key"))) == [
        (2, 2, 1, False, 1, 1, False)
    ]


def test_values_at_tolerance_limit_pass_at_any_magnitude(run):
    just_over = "949" + "0" * 24 + ".0000000001"
    counts = [
        ("949", "1000"),
        ("949e15", "1000e15"),
        ("949e24", "1e27"),
        ("947e24", "1e27"),
        (just_over, "1e27"),
    ]
    measures = ("Unemployment rate", "Employed persons", "Labour Force")
    records = [
        make_labour_row(format_period(i), *obs)
        for i, pair in enumerate(counts)
        for obs in zip(("5.2", *pair), measures)
    ]
    assert rows(
        run(statistics.labour_identity_check, raw_labour_force=records).select(
            "time_period"
        )
    ) == [("2000-05",)]


def test_value_at_exactly_ten_mads_is_not_an_outlier_at_any_magnitude(run):
    """Relative to each base, the median is 0 and the median absolute deviation (MAD) is 1, in units of 1e-10."""
    records = [
        make_labour_row(
            format_period(month), f"{base + offset}e-10", region=f"{base}/{last_offset}"
        )
        for base in (0, 9 * 10**37, -9 * 10**37)
        for last_offset in (10, 11)
        for month, offset in enumerate([-1, -1, -1, 0, 1, 1, last_offset])
    ]
    outliers = rows(
        run(statistics.series_outliers, raw_labour_force=records).select(
            "series_key", "local_spread"
        )
    )
    assert [(key[-5:], mad) for key, mad in outliers] == [
        ("/11|M", pytest.approx(1e-10))
    ] * 3


def test_point_in_time_mart_reflects_revisions(spark, tmp_path):
    deliveries = [
        make_stat_file(
            3, [make_labour_row("2015-03", 6), make_labour_row("2015-04", 7)], day=1
        ),
        make_stat_file(
            2, [make_labour_row("2015-03", 5), make_labour_row("2015-04", "np")], day=5
        ),
        make_stat_file(1, [make_labour_row("2015-03", 9)], day=5),
        make_stat_file(4, "", day=8),
    ]
    data_dir = write_inputs(tmp_path, stat_files=deliveries)
    columns = ("as_of", "period_month", "unemployment_rate")
    assert rows(files.macro_mart_as_known(spark, data_dir).select(*columns)) == [
        (make_timestamp(1), MARCH, 6),
        (make_timestamp(1), APRIL, 7),
        (make_timestamp(5), MARCH, 5),
        (make_timestamp(8), MARCH, 5),
    ]
    snapshot = files.macro_mart_as_known(spark, data_dir, as_of=make_timestamp(3))
    assert rows(snapshot.select(*columns)) == [
        (make_timestamp(3), MARCH, 6),
        (make_timestamp(3), APRIL, 7),
    ]


def test_loan_scd2_history_and_point_in_time_snapshots(spark, tmp_path, warehouse_dir):
    updates = [
        update(1, 1, 1),
        update(3, 2, 1),
        update(2, 2, 1, amount=None),
        update(4, 6, 1, amount=5),
    ] * 2
    updates += [update(5, 6, 2)]
    data_dir = write_inputs(
        tmp_path / "in",
        loans=[make_loan(1)],
        loan_updates=updates,
        fx_daily=[make_fx_rate("2015-03-02", 0.5)],
    )
    history = merges.loan_fact_history(spark, data_dir, warehouse_dir)
    assert rows(
        history.select(
            "loan_key",
            "version",
            "loan_amount_aud",
            "update_id",
            "valid_from",
            "valid_to",
        )
    ) == [
        (1, 1, 2000, None, None, make_timestamp(2)),
        (1, 2, None, 2, make_timestamp(2), make_timestamp(2)),
        (1, 3, 2000, 3, make_timestamp(2), make_timestamp(6)),
        (1, 4, 10, 4, make_timestamp(6), None),
        (2, 1, 2000, 5, make_timestamp(6), None),
    ]
    snapshots = [
        merges.loan_fact_as_of(Warehouse(spark, warehouse_dir), make_timestamp(day))
        for day in (0, 2, 9)
    ]
    assert [rows(fact.select("loan_key", "version")) for fact in snapshots] == [
        [(1, 1)],
        [(1, 3)],
        [(1, 4), (2, 1)],
    ]


def test_region_with_only_original_series_is_seasonally_adjusted_and_flagged(run):
    def make_unadjusted_row(month, region):
        value = 5 * (1.2, 0.8)[month % 2]
        return make_labour_row(
            format_period(month),
            value,
            tsest="O",
            adjustment_type="Original",
            region=region,
            region_2=region,
        )

    records = [
        make_unadjusted_row(month, region)
        for month in range(48)
        for region in ("AUS", "NT")
    ] + [make_labour_row(format_period(20), 9)]
    result = run(economy.macro_mart_with_adjusted_series, raw_labour_force=records)
    [national, *regional] = rows(
        result.select(
            "region_code", "unemployment_rate", "unemployment_rate_adjusted_here"
        )
    )
    assert national == ("AUS", 9, False) and len(regional) == 48
    assert all(
        code == "NT" and abs(value - 5) < 0.15 and is_adjusted
        for code, value, is_adjusted in regional
    )


def test_unemployment_shock_scales_default_odds_of_all_modelled_loans(spark, small_dir):
    stressed = credit.unemployment_stress_test(spark, small_dir).toPandas()
    fit = (
        credit.default_macro_model(spark, small_dir)
        .where("term = 'unemployment_rate'")
        .first()
    )
    assert stressed.groupby("shock_points").loan_count.sum().to_dict() == dict.fromkeys(
        (0, 1, 2, 4), fit.loan_count
    )

    single_loan_groups = stressed[stressed.loan_count == 1].sort_values(
        ["issue_year", "loan_purpose_key"]
    )
    baseline, shocked = (
        single_loan_groups[
            single_loan_groups.shock_points == points
        ].expected_bad_rate.to_numpy()
        for points in (0, 4)
    )
    assert len(baseline) and shocked / (1 - shocked) == pytest.approx(
        baseline / (1 - baseline) * math.exp(4 * fit.coefficient)
    )
    assert (
        stressed.expected_bad_amount_aud.isna() == (stressed.converted_count == 0)
    ).all()
