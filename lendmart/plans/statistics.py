"""Queries for typed observations and data quality checks on statistical series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendmart.datasets import (
    BUSINESS_STRUCTURE,
    BUSINESS_TURNOVER,
    LABOUR_FORCE,
    MONTHLY_DATASETS,
)
from lendmart.operators import revisions, series
from lendmart.operators.frames import union_all
from lendmart.plans.inputs import Inputs


def stage_business_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the annual business-structure records to typed columns, preserving all rows and the raw value text."""
    return Inputs(spark, data_dir).staged(BUSINESS_STRUCTURE)


def stage_business_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the business-turnover records to typed columns, preserving all rows and the raw value text."""
    return Inputs(spark, data_dir).staged(BUSINESS_TURNOVER)


def stage_labour_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the labour-force records to typed columns, preserving all rows and the raw value text."""
    return Inputs(spark, data_dir).staged(LABOUR_FORCE)


def dim_business_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business-structure observations with a non-null value."""
    return Inputs(spark, data_dir).dimension(BUSINESS_STRUCTURE)


def dim_business_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business-turnover observations with a non-null value."""
    return Inputs(spark, data_dir).dimension(BUSINESS_TURNOVER)


def dim_labour_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labour-force observations with a non-null value."""
    return Inputs(spark, data_dir).dimension(LABOUR_FORCE)


def observation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations that were loaded with conflicting values."""
    return revisions.find_conflicts(Inputs(spark, data_dir).loaded_values())


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range, gaps and latest value of each monthly series."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        series.coverage(inputs.staged(dataset), dataset) for dataset in MONTHLY_DATASETS
    )


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers relative to neighbouring monthly values, such as those caused by a misplaced decimal point."""
    return series.find_outliers(Inputs(spark, data_dir).monthly_series())


def labour_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published unemployment rates that are inconsistent with the underlying head counts."""
    return series.find_unemployment_rate_mismatches(
        Inputs(spark, data_dir).staged(LABOUR_FORCE)
    )


def turnover_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published turnover changes that are inconsistent with the change in the underlying index."""
    return series.find_turnover_change_mismatches(
        Inputs(spark, data_dir).staged(BUSINESS_TURNOVER)
    )
