"""Builders for test input rows. All generated data is synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from lendmart.datasets import (
    BUSINESS_STRUCTURE,
    BUSINESS_TURNOVER,
    LABOUR_FORCE,
    Dataset,
)


def make_loan(
    key: int,
    month: str | None = "2015-03-01",
    amount: object = 1000,
    **overrides: object,
) -> dict:
    return {
        "loan_key": key,
        "loan_id": f"T-{key}",
        "issue_month": month and date.fromisoformat(month),
        "loan_purpose_key": 1,
        "borrower_profile_key": 1,
        "annual_income_usd": Decimal(50_000),
        "debt_to_income_ratio": Decimal(20),
        "loan_amount_usd": None if amount is None else Decimal(str(amount)),
        "fico_score": 700,
        "is_defaulted": False,
        "default_flag": 0,
        "estimated_risk_amount_usd": Decimal(50),
        "estimated_revenue_usd": Decimal(120),
        "source_system": "test",
        **overrides,
    }


def update(
    update_id: int, day: int, key: int, *args: object, **overrides: object
) -> dict:
    return {
        "update_id": update_id,
        "changed_at": make_timestamp(day),
        **make_loan(key, *args, **overrides),
    }


def make_timestamp(day: int) -> datetime:
    return datetime(2021, 1, 1) + timedelta(days=day)


def make_fx_rate(day: str, usd_rate: object, **other_rates: object) -> dict:
    quotes = {"aud_to_usd": usd_rate, **other_rates}
    return {
        "rate_date": date.fromisoformat(day),
        **{k: Decimal(str(v)) for k, v in quotes.items() if v is not None},
    }


def format_period(months_since_2000: int) -> str:
    return f"{2000 + months_since_2000 // 12}-{months_since_2000 % 12 + 1:02d}"


def make_labour_row(
    time_period: str | None,
    value: object,
    measure: str = "Unemployment rate",
    **overrides: str | None,
) -> dict:
    dimensions = {"sex": "P", "sex_2": "Persons", "age": "ALL", "age_2": "All ages"}
    return (
        _make_monthly_row(LABOUR_FORCE, time_period, value, measure)
        | dimensions
        | overrides
    )


def make_turnover_row(
    time_period: str | None,
    value: object,
    measure: str = "Business Turnover Index",
    **overrides: str,
) -> dict:
    dimensions = {"price_adjustment": "C", "industry": "D01", "industry_2": "Timber"}
    return (
        _make_monthly_row(BUSINESS_TURNOVER, time_period, value, measure)
        | dimensions
        | overrides
    )


def make_structure_row(time_period: str, value: object, **overrides: str) -> dict:
    return dict.fromkeys(BUSINESS_STRUCTURE.raw_columns) | {
        "measure": "B0",
        "measure_2": "Number of businesses",
        "it_emp_size": "ALL",
        "anzsic_2006": "D01",
        "innov_status": "ALL",
        "asgs_2016": "AUS",
        "region": "Australia",
        "frequency": "A",
        "time_period": time_period,
        "obs_value": str(value),
        **overrides,
    }


def _make_monthly_row(
    dataset: Dataset, time_period: str | None, value: object, measure: str
) -> dict:
    return dict.fromkeys(dataset.raw_columns) | {
        "measure": "".join(word[0] for word in measure.split()),
        "measure_2": measure,
        "tsest": "S",
        "adjustment_type": "Seasonally Adjusted",
        "region": "AUS",
        "region_2": "Australia",
        "freq": "M",
        "time_period": time_period,
        "obs_value": None if value is None else str(value),
        "unit_mult": "0",
    }


def to_csv_text(records: Sequence[Mapping]) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(records[0]))
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def make_stat_file(
    file_id: int,
    content: str | Sequence[Mapping],
    day: int = 0,
    dataset: str = "labour_force",
) -> dict:
    return {
        "file_id": file_id,
        "dataset": dataset,
        "file_name": f"{dataset}_{file_id}.csv",
        "delivered_at": make_timestamp(day),
        "content": content if isinstance(content, str) else to_csv_text(content),
    }


def make_workbook(workbook_id: int, content: bytes, day: int = 0) -> dict:
    file_name = f"quotes_{workbook_id}.xlsx"
    return {
        "workbook_id": workbook_id,
        "file_name": file_name,
        "delivered_at": make_timestamp(day),
        "content": content,
    }


def make_sheet_cells(sheet_id: int, rows: Mapping[int, Sequence[object]]) -> list[dict]:
    """Build cell records from rows keyed by row index, skipping None and inferring each kind from the value's type."""
    kind_by_type = {
        bool: "bool",
        int: "number",
        float: "number",
        date: "date",
        str: "text",
    }
    return [
        {
            "sheet_id": sheet_id,
            "row_idx": row_idx,
            "col_idx": col_idx,
            "kind": kind_by_type[type(value)],
            "value": str(value).lower() if isinstance(value, bool) else str(value),
        }
        for row_idx, values in rows.items()
        for col_idx, value in enumerate(values)
        if value is not None
    ]
