"""Make bad rates comparable across issue years by raking to the portfolio's purpose, FICO and debt-to-income mix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lendmart.functions.sql import aliased_exprs
from lendmart.operators.credit import RESOLVED
from lendmart.sources.storage import checkpoint

SCORE_CLASS = (
    "CASE WHEN fico_score < 680 THEN 0 WHEN fico_score < 720 THEN 1 ELSE 2 END"
)
RATIO_CLASS = "CASE WHEN debt_to_income_ratio < 15 THEN 0 WHEN debt_to_income_ratio < 25 THEN 1 ELSE 2 END"
RAKING_ITERATIONS = 25

# Grid of score class by ratio class, with cells indexed in row-major order.
_GRID_SHAPE = (3, 3)
_CELL_INDICES = range(9)
_RESULT_SCHEMA = pa.schema(
    {"issue_year": pa.int32(), "loan_count": pa.int64()}
    | dict.fromkeys(("bad_rate", "adjusted_bad_rate", "effective_loans"), pa.float64())
)


def mix_adjusted_bad_rates(loans: DataFrame) -> DataFrame:
    """Compute the raw bad rate, mix-adjusted bad rate and effective sample size for each issue year.

    Each raking iteration adjusts for purpose, then score, then ratio, so a loan's weight is the product of its purpose
    factor and its score/ratio cell factor. Purpose factors are computed in Spark, so their cardinality is not limited.
    Only per-year sums over the nine cells are collected to the driver to update the cell factors.
    """
    purpose_counts = checkpoint(_counts_by_purpose(loans))
    counts = _sums_by_year(purpose_counts, "loans[{cell}]", "bad[{cell}]")
    target = sum(
        (year_counts[0] for year_counts in counts.values()), np.zeros(_GRID_SHAPE)
    )
    factors = {year: np.ones(_GRID_SHAPE) for year in counts}
    for _ in range(RAKING_ITERATIONS if counts else 0):
        map_entries = (
            f"{year}, array({', '.join(f'{x:.17e}D' for x in grid.flat)})"
            for year, grid in factors.items()
        )
        total_sql = " + ".join(
            f"loans[{cell}] * factors[{cell}]" for cell in _CELL_INDICES
        )
        with_factors = purpose_counts.withColumn(
            "factors", expr(f"map({', '.join(map_entries)})[issue_year]")
        )
        weighted = with_factors.withColumn("factor", expr(f"in_book / ({total_sql})"))
        terms = (
            "factor * loans[{cell}]",
            "factor * bad[{cell}]",
            "pow(factor, 2) * loans[{cell}]",
        )
        sums = _sums_by_year(weighted, *terms)
        for year, grid in factors.items():
            for axis in (1, 0):
                marginal = (sums[year][0] * grid).sum(axis=axis, keepdims=True)
                grid *= np.divide(
                    target.sum(axis=axis, keepdims=True),
                    marginal,
                    out=np.ones_like(marginal),
                    where=marginal > 0,
                )

    rows = []
    for year, grid in factors.items():
        n_loans, n_bad = counts[year].sum(axis=(1, 2))
        total_weight, bad_weight, sum_of_squares = (
            sums[year] * [grid, grid, grid**2]
        ).sum(axis=(1, 2))
        values = (
            year,
            int(n_loans),
            n_bad / n_loans,
            bad_weight / total_weight,
            total_weight**2 / sum_of_squares,
        )
        rows.append(dict(zip(_RESULT_SCHEMA.names, values)))
    return loans.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _RESULT_SCHEMA)
    )


def _counts_by_purpose(loans: DataFrame) -> DataFrame:
    """Count ``loans`` and ``bad`` loans by cell per year and purpose; ``in_book`` is the purpose's portfolio total."""
    required_columns = [
        "issue_month",
        "loan_purpose_key",
        "fico_score",
        "debt_to_income_ratio",
    ]
    cell_index = expr(f"3 * {SCORE_CLASS} + {RATIO_CLASS}")
    valid_loans = (
        loans.filter(RESOLVED)
        .dropna(subset=required_columns)
        .withColumn("cell", cell_index)
    )
    count_exprs = {
        name: "array("
        + ", ".join(
            f"count_if(cell = {cell} AND {condition})" for cell in _CELL_INDICES
        )
        + ")"
        for name, condition in (("loans", "true"), ("bad", "default_flag = 1"))
    }
    grouped = valid_loans.groupBy(
        F.year("issue_month").alias("issue_year"), "loan_purpose_key"
    )
    counts = grouped.agg(*aliased_exprs(**count_exprs, size="count(*)"))
    return counts.withColumn(
        "in_book", expr("sum(size) OVER (PARTITION BY loan_purpose_key)")
    )


def _sums_by_year(purpose_counts: DataFrame, *terms: str) -> dict[int, np.ndarray]:
    """Sum each SQL term by year and cell, returning one grid per term for each year."""
    sums_sql = ", ".join(
        f"double(sum({term.format(cell=cell)}))"
        for term in terms
        for cell in _CELL_INDICES
    )
    rows = (
        purpose_counts.groupBy("issue_year").agg(expr(f"array({sums_sql})")).collect()
    )
    return {
        year: np.reshape(values, (len(terms), *_GRID_SHAPE)) for year, values in rows
    }
