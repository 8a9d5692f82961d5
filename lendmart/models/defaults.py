"""Logistic regression models of loan default, fitted on all eligible loans with distributed Newton steps (IRLS)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, year

from lendmart.functions.sql import aliased_exprs
from lendmart.operators.credit import (
    COMPLETE_APPLICATION,
    RESOLVED,
    VALID_RATIO,
    VALID_SCORE,
)
from lendmart.sources.storage import checkpoint

INTERCEPT = "intercept"

_HAS_AMOUNT_AND_INCOME = "loan_amount_usd > 0 AND annual_income_usd > 0"
_LOG_AMOUNT_TO_INCOME = "ln(double(loan_amount_usd) / double(annual_income_usd))"

# Scorecard features, centred on a typical loan and null when invalid. Each also gets a missing-value indicator.
SCORECARD_INPUTS = {
    "score": f"if({VALID_SCORE}, (fico_score - 700) / 50, NULL)",
    "debt_ratio": f"if({VALID_RATIO}, (double(debt_to_income_ratio) - 18) / 10, NULL)",
    "burden": f"if({_HAS_AMOUNT_AND_INCOME}, greatest(-3, least({_LOG_AMOUNT_TO_INCOME} + 1.75, 3)), NULL)",
    "income": "if(annual_income_usd > 0, greatest(-3, least(ln(annual_income_usd) - 11, 3)), NULL)",
}
# Just enough L2 regularisation to keep the fit stable when a feature is constant in the training data.
SCORECARD_PENALTY = 1e-5
# Smoothing prior: each purpose's bad rate is shrunk as if it had this many extra loans at the overall bad rate.
PURPOSE_PRIOR_LOANS = 100
MAX_BROADCAST_PURPOSES = 1_000_000

MACRO_TERMS = {
    "fico_score": "fico_score",
    "debt_to_income_ratio": "debt_to_income_ratio",
    "log_amount_to_income": _LOG_AMOUNT_TO_INCOME,
    "unemployment_rate": "unemployment_rate",
}


def fit_logistic(
    loans: DataFrame, terms: Mapping[str, str], reg_param: float = 0.0
) -> tuple[dict[str, float], int]:
    """Fit a logistic regression of ``default_flag`` on the SQL ``terms``; return the coefficients and loan count.

    The coefficients are empty unless the data contains both good and bad loans.
    """
    features = array_to_vector(
        F.expr("array(" + ", ".join(f"double({term})" for term in terms.values()) + ")")
    )
    examples = loans.select(
        F.expr("double(default_flag) AS label"), features.alias("features")
    ).persist()
    try:
        loan_count, bad_count = examples.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if bad_count in (0, loan_count):
            return {}, loan_count
        model = GeneralizedLinearRegression(
            family="binomial", regParam=reg_param, tol=1e-7, maxIter=50
        ).fit(examples)
    finally:
        examples.unpersist()
    return {
        INTERCEPT: model.intercept,
        **dict(zip(terms, map(float, model.coefficients))),
    }, loan_count


def score_out_of_time_loans(loans: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on resolved loans issued before ``cutoff_date``; predict ``default_probability`` for loans from then on."""
    training = loans.filter(col("issue_month") < cutoff_date).filter(RESOLVED)
    overall_bad_rate, purpose_risks = _estimate_purpose_risks(training)
    terms = {"purpose": "coalesce(purpose_risk, 0)"}
    for name, expr in SCORECARD_INPUTS.items():
        terms |= {
            name: f"coalesce({expr}, 0)",
            f"{name}_unknown": f"int({expr} IS NULL)",
        }
    coefficients, _ = fit_logistic(
        training.join(purpose_risks, "loan_purpose_key", "left"),
        terms,
        SCORECARD_PENALTY,
    )

    probability = (
        _predict_probability(coefficients, terms)
        if coefficients
        else lit(overall_bad_rate).cast("double")
    )
    out_of_time = loans.filter(col("issue_month") >= cutoff_date).join(
        purpose_risks, "loan_purpose_key", "left"
    )
    return out_of_time.select(
        "loan_key",
        "issue_month",
        "default_flag",
        probability.alias("default_probability"),
    )


def _estimate_purpose_risks(training: DataFrame) -> tuple[float | None, DataFrame]:
    """Return the overall bad rate and ``purpose_risk``: each purpose's smoothed excess, in tens of percentage points."""
    counts = checkpoint(
        training.groupBy("loan_purpose_key").agg(
            *aliased_exprs(loans="count(*)", bad="sum(default_flag)")
        )
    )
    purpose_count, overall_bad_rate = counts.selectExpr(
        "count(*)", "sum(bad) / sum(loans)"
    ).first()
    excess_risk = (
        10
        * (col("bad") - col("loans") * overall_bad_rate)
        / (col("loans") + PURPOSE_PRIOR_LOANS)
    )
    risks = counts.select("loan_purpose_key", excess_risk.alias("purpose_risk"))
    return overall_bad_rate, (
        broadcast(risks) if purpose_count <= MAX_BROADCAST_PURPOSES else risks
    )


def estimate_unemployment_effect(
    loans: DataFrame, labour_indicators: DataFrame
) -> DataFrame:
    """Return unregularised coefficients for unemployment at issue and the loan features, in their original units."""
    coefficients, loan_count = fit_logistic(
        _with_unemployment(loans, labour_indicators), MACRO_TERMS
    )
    terms = [INTERCEPT, *MACRO_TERMS]
    estimates = pa.table(
        {
            "term": terms,
            "coefficient": pa.array(map(coefficients.get, terms), pa.float64()),
        }
    )
    return loans.sparkSession.createDataFrame(estimates).withColumn(
        "loan_count", lit(loan_count).cast("bigint")
    )


def stress_unemployment(
    loans: DataFrame, labour_indicators: DataFrame, shocks: Sequence[int]
) -> DataFrame:
    """Return expected bad rates and amounts per shock (points added to unemployment at issue), issue year and purpose.

    Uses the same model as ``estimate_unemployment_effect``, fitted once, and assumes zero recovery. The expected
    values are null unless the data contains both good and bad loans.
    """
    eligible_loans = _with_unemployment(loans, labour_indicators)
    coefficients, _ = fit_logistic(eligible_loans, MACRO_TERMS)
    shocked_terms = MACRO_TERMS | {
        "unemployment_rate": "(double(unemployment_rate) + shock_points)"
    }
    probability = (
        _predict_probability(coefficients, shocked_terms)
        if coefficients
        else lit(None).cast("double")
    )
    shocked = eligible_loans.withColumn(
        "shock_points", explode(lit(sorted(set(shocks))))
    ).withColumn("chance", probability)
    return shocked.groupBy(
        "shock_points", year("issue_month").alias("issue_year"), "loan_purpose_key"
    ).agg(
        *aliased_exprs(
            loan_count="count(*)",
            converted_count="count(loan_amount_aud)",
            expected_bad_rate="avg(chance)",
            expected_bad_amount_usd="sum(chance * double(loan_amount_usd))",
            expected_bad_amount_aud="sum(chance * double(loan_amount_aud))",
        )
    )


def _with_unemployment(loans: DataFrame, labour_indicators: DataFrame) -> DataFrame:
    monthly_unemployment = broadcast(
        labour_indicators.filter("unemployment_rate IS NOT NULL")
    )
    eligible_loans = loans.filter(f"{RESOLVED} AND {COMPLETE_APPLICATION}")
    return eligible_loans.join(
        monthly_unemployment, F.expr("issue_month = period_month")
    )


def _predict_probability(
    coefficients: Mapping[str, float], terms: Mapping[str, str]
) -> Column:
    log_odds = " + ".join(
        f"{weight!r}D * {terms.get(name, '1')}" for name, weight in coefficients.items()
    )
    return F.expr(f"1 / (1 + exp(-({log_odds})))")
