"""Explicit schemas for the input tables, so jobs can plan reads without schema inference."""

from lendmart.datasets import DATASETS

LOAN_TYPES = {
    "loan_key": "bigint",
    "loan_id": "string",
    "issue_month": "date",
    "loan_purpose_key": "bigint",
    "borrower_profile_key": "bigint",
    "annual_income_usd": "decimal(18,2)",
    "debt_to_income_ratio": "decimal(9,2)",
    "loan_amount_usd": "decimal(18,2)",
    "fico_score": "int",
    "is_defaulted": "boolean",
    "default_flag": "int",
    "estimated_risk_amount_usd": "decimal(18,2)",
    "estimated_revenue_usd": "decimal(18,2)",
    "source_system": "string",
}
LOAN_COLUMNS = list(LOAN_TYPES)

# Non-USD currencies quoted against AUD, in the column order of the daily rate table.
OTHER_CURRENCIES = "cny jpy eur krw gbp sgd inr thb nzd twd myr idr vnd aed pgk hkd cad zar chf php sdr".split()

# Maps each report series ID to its column in the daily rate table.
RATE_SERIES = {
    "FXRUSD": "aud_to_usd",
    "FXRTWI": "aud_twi_index",
    **{f"FXR{currency.upper()}": f"aud_to_{currency}" for currency in OTHER_CURRENCIES},
}
RATE_COLUMNS = list(RATE_SERIES.values())

_LOAN_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LOAN_TYPES.items()
)

INPUT_SCHEMAS = {
    "loans": _LOAN_SCHEMA,
    "loan_updates": f"update_id bigint, changed_at timestamp_ntz, {_LOAN_SCHEMA}",
    "fx_daily": "rate_date date, "
    + ", ".join(f"{name} decimal(18,6)" for name in RATE_COLUMNS),
    **{
        dataset.raw_table: ", ".join(f"{name} string" for name in dataset.raw_columns)
        for dataset in DATASETS
    },
    "stat_files": "file_id bigint, dataset string, file_name string, delivered_at timestamp_ntz, content string",
    "workbooks": "workbook_id bigint, file_name string, delivered_at timestamp_ntz, content binary",
    "sheet_cells": "sheet_id bigint, row_idx bigint, col_idx int, kind string, value string",
}
