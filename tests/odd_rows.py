"""Synthetic edge-case rows added to the test tables: skewed keys, ties, extreme values and malformed text."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tests.made_up import (
    make_labour_row,
    make_loan,
    format_period,
    make_fx_rate,
    make_sheet_cells,
    make_stat_file,
    make_structure_row,
    make_turnover_row,
    update,
)

LARGEST_AMOUNT = Decimal("9999999999999999.99")
NUMERIC_STRINGS = [" 7 ", "7.", ".5", "+1e3", "1E-12", "-0.00000000005"]
NUMERIC_STRINGS += ["\t7", "7\n", "１２", "1e28", "0x10", "1 0", "--1"]
PERIODS = [
    "2015-13",
    "2015-00",
    "0000-01",
    "9999-13",
    "2015-2.5",
    " 2015-03",
    "99999999999-01",
    "-",
    "",
    None,
]

LOANS = [
    # Data skew: many loans share the same loan ID, profile, month and risk ratio.
    *(
        make_loan(
            key, loan_id="hot-1", borrower_profile_key=7, default_flag=key % 7 // 5
        )
        for key in range(1, 11_001)
    ),
    *(
        make_loan(
            key, "2016-05-01", LARGEST_AMOUNT, estimated_revenue_usd=-LARGEST_AMOUNT
        )
        for key in range(-20, 0)
    ),
    {"loan_key": 20_001},
    make_loan(20_002, "2003-02-01", None, loan_id=" twin "),
    make_loan(20_003, "2003-02-01", None, loan_id="TWIN"),
    make_loan(20_004, "2004-01-31", 5, loan_id="straße"),
    make_loan(
        20_005,
        "2004-01-31",
        -5,
        loan_id="STRASSE",
        estimated_risk_amount_usd=Decimal(-50),
    ),
    make_loan(
        20_006,
        "2021-06-01",
        "0.01",
        loan_id="\t",
        estimated_risk_amount_usd=LARGEST_AMOUNT,
        default_flag=1,
    ),
    make_loan(
        20_007,
        "2020-06-01",
        3,
        fico_score=850,
        debt_to_income_ratio=Decimal(100),
        loan_purpose_key=-9,
    ),
    make_loan(
        20_008,
        "2020-06-01",
        3,
        estimated_risk_amount_usd=Decimal("-0.01"),
        borrower_profile_key=-1,
    ),
]

LOAN_UPDATES = [
    *[update(1, 5, 1, "2016-01-01", default_flag=1)] * 2000,
    *(
        update(update_id, update_id % 9, 2, amount=update_id)
        for update_id in range(10, 500)
    ),
    update(2, 1, 20_002, "2019-01-01"),
    update(3, 1, 20_003, None, None, source_system=None),
]

FX_DAILY = [
    make_fx_rate("2020-06-01", "0.5", aud_to_eur="0.000001"),
    make_fx_rate("2020-06-01", "1.0", aud_to_eur="0.000002"),
    make_fx_rate("2021-06-30", "0.000003", aud_to_jpy="0"),
    make_fx_rate("2003-02-03", None, aud_to_eur="0.6"),
]

RAW_LABOUR_FORCE = [
    *[make_labour_row("2012-01", "5.5")] * 7000,
    *(make_labour_row("2001-01", text) for text in NUMERIC_STRINGS),
    *(make_labour_row(text, 4) for text in PERIODS),
    *(
        make_labour_row(format_period(month), 3, region="FLAT", region_2="Flat")
        for month in range(100, 220)
    ),
    make_labour_row("2002-01", 1, region="X", unit_mult="10"),
    make_labour_row("2002-02", 1, region="X", unit_mult="9"),
    # The first rate is exactly at the tolerance limit, and the second just exceeds it.
    *(
        make_labour_row(month, value, region=None)
        for month, value in (("2002-03", "5.1"), ("2002-04", "5.1000000001"))
    ),
    *(
        make_labour_row(month, "66.5", "Employed persons", region=None)
        for month in ("2002-03", "2002-04")
    ),
    *(
        make_labour_row(month, "70", "Labour Force", region=None)
        for month in ("2002-03", "2002-04")
    ),
    # The middle values are exactly at, and just over, ten median absolute deviations (MADs) from the median.
    *(
        make_labour_row(format_period(i), value, region="ON")
        for i, value in enumerate([0.1, 0.2, 0.3, 1.3, 0.3, 0.2, 0.4])
    ),
    *(
        make_labour_row(format_period(i), v, region="OFF")
        for i, v in enumerate([0.1, 0.2, 0.3, 1.3000000001, 0.3, 0.2, 0.4])
    ),
    {},
]

RAW_BUSINESS_TURNOVER = [
    *(make_turnover_row(text, 4) for text in PERIODS),
    *(
        make_turnover_row(month, level)
        for month, level in (
            ("2001-01", 70),
            ("2001-02", 77),
            ("2001-04", 0),
            ("2001-05", 1),
        )
    ),
    *(
        make_turnover_row(
            format_period(month), "10.25", "Business Turnover Percentage Change"
        )
        for month in range(12, 60)
    ),
    {},
]

RAW_BUSINESS_STRUCTURE = [
    make_structure_row("1999", 12),
    make_structure_row("2020.4", 1),
    make_structure_row("2019-03", 5, frequency="M"),
    {},
]

STAT_FILES = [
    make_stat_file(1, "\ufeff\r\n\n"),
    make_stat_file(
        2,
        '\ufeff"MEASURE",Measure, Time Period ,2016 ASGS,%,\r\n\r\n"",,"2015-01"\n \n""',
    ),
    make_stat_file(3, 'a,a,a_2,"x\n""y"""\n1,"bad"x,3\n'),
    make_stat_file(4, 'obs_value,"open\n1,2\n'),
    make_stat_file(5, 'obs_value\n1\n"unclosed'),
    make_stat_file(
        6,
        'obs_comment,obs_value\n"a ""q"", b\r\n\r\nc",5,surplus\nlone\rreturn,6\n,\n',
        dataset="retail",
    ),
    make_stat_file(
        7,
        [
            make_labour_row("2030-01", 9),
            make_labour_row("2030-01", 8, obs_status="r"),
            make_labour_row("2030-02", 1),
        ],
        day=900,
    ),
    make_stat_file(
        8,
        [make_labour_row("2030-02", "np"), make_labour_row("2030-03", 2, region="")],
        day=900,
    ),
    make_stat_file(9, [make_labour_row("2030-03", 3, region=None)], day=899),
    make_stat_file(10, [make_labour_row("2030-03", 3, region=None)], day=901),
]

SHEET_CELLS = [
    *make_sheet_cells(
        1,
        {
            0: ["Series ID", "FXRUSD"],
            **{row: [40_000 + row % 3000, 0.7 + row / 1e5] for row in range(1, 3001)},
        },
    ),
    *make_sheet_cells(2, {0: ["Title", "ends above the usual header row"]}),
    *make_sheet_cells(3, {11: [date(2013, 1, 2), None, 1.5], 12: [None, 2]}),
    *make_sheet_cells(
        4,
        {
            3: ["\xa0SERIES ID\t", "FXRUSD"],
            4: ["02-jan-2014", "CLOSED"],
            6: ["Series ID", "FXREUR"],
        },
    ),
    *make_sheet_cells(
        5,
        {
            0: [41_000, 1, 1, 1, 1, 1, 1, 1],
            1: [
                "series id",
                "FXRUSD",
                " ",
                "nan",
                "FXRUSD",
                "rate_date",
                "col_2",
                "only above",
            ],
            2: [41_641.75, "0.1234565", "1e999", "1d", 1e13, True, "-.5"],
            3: ["03/02/2014", 1e12, 1],
            4: ["12/25/2014", -1],
            5: ["31/02/2014", 1],
            6: ["1677-12-31", 1],
            7: ["2261-12-31T23:59:59", 0],
            8: [True, 1],
            9: [1e300, 1],
            10: ["41641", 1],
        },
    ),
]

ROWS_BY_TABLE = {
    "loans": LOANS,
    "loan_updates": LOAN_UPDATES,
    "fx_daily": FX_DAILY,
    "raw_labour_force": RAW_LABOUR_FORCE,
    "raw_business_turnover": RAW_BUSINESS_TURNOVER,
    "raw_business_structure": RAW_BUSINESS_STRUCTURE,
    "stat_files": STAT_FILES,
    "sheet_cells": SHEET_CELLS,
}
