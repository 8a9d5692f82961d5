"""Data validation and credit risk analysis for the loan portfolio."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendmart.datasets import LABOUR_FORCE
from lendmart.jobs import layers
from lendmart.models import defaults, reweighting, segments
from lendmart.operators import credit, loans, marts
from lendmart.plans.inputs import Inputs
from lendmart.sources.warehouse import Warehouse


def loan_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the valid loans, quarantine those that would distort the marts, and return the rejection reasons."""
    quarantined = layers.quarantine_loans(
        Warehouse(spark, warehouse_dir), Inputs(spark, data_dir).loans()
    )
    return quarantined.select("loan_key", "reasons")


def repeated_loan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan IDs duplicated under different keys, and the amount by which they overstate the portfolio."""
    return loans.find_duplicate_ids(Inputs(spark, data_dir).loans())


def credit_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volume, bad rate and margin across issue years, score bands and debt-to-income bands."""
    inputs = Inputs(spark, data_dir)
    return credit.band_performance(inputs.loans(), inputs.monthly_rates())


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in the credit score, debt-to-income, loan size and income distributions."""
    return credit.population_stability(Inputs(spark, data_dir).loans())


def loan_outcome_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging the update feed would move loans and volume between good, bad and unresolved outcomes."""
    inputs = Inputs(spark, data_dir)
    return loans.outcome_migration(inputs.loans(), inputs.table("loan_updates"))


def top_risk_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten loans by estimated risk for each issue month."""
    inputs = Inputs(spark, data_dir)
    return credit.top_risks(inputs.loans(), inputs.monthly_rates())


def profile_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure lending concentration across borrower profiles for each year."""
    return credit.concentration(Inputs(spark, data_dir).loans())


def profile_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each loan with the volume and outcomes of prior loans to the same borrower profile."""
    return credit.add_profile_history(Inputs(spark, data_dir).loans())


def score_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per issue year, how well the credit score separates bad loans from good ones."""
    return credit.score_discrimination(Inputs(spark, data_dir).loans())


def risk_estimate_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the supplied risk estimates against actual outcomes by decile."""
    return credit.risk_backtest(Inputs(spark, data_dir).loans())


def mix_adjusted_bad_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bad rates across issue years, reweighting each year to the overall portfolio mix."""
    return reweighting.mix_adjusted_bad_rates(Inputs(spark, data_dir).loans())


def loan_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster loans into six segments by credit score, debt-to-income, income and loan size."""
    return segments.segment_loans(Inputs(spark, data_dir).loans())


def default_model_scores(
    spark: SparkSession, data_dir: str, first_scored: date = date(2017, 1, 1)
) -> DataFrame:
    """Train a default risk model on loans issued before ``first_scored`` and score the out-of-time loans."""
    return defaults.score_out_of_time_loans(
        Inputs(spark, data_dir).loans(), first_scored
    )


def default_macro_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how unemployment at origination relates to default, controlling for loan characteristics."""
    inputs = Inputs(spark, data_dir)
    return defaults.estimate_unemployment_effect(
        inputs.loans(), marts.labour_indicators(inputs.dimension(LABOUR_FORCE))
    )


def unemployment_stress_test(
    spark: SparkSession, data_dir: str, shocks: Sequence[int] = (0, 1, 2, 4)
) -> DataFrame:
    """Estimate bad loan volume by issue year and purpose under shocks to unemployment at origination."""
    inputs = Inputs(spark, data_dir)
    labour = marts.labour_indicators(inputs.dimension(LABOUR_FORCE))
    return defaults.stress_unemployment(inputs.loans_in_aud(), labour, shocks)
