"""Raw schemas and raw-to-staging column mappings for the three statistical datasets."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple


class CodeLabelPair(NamedTuple):
    """Two raw columns that are staged as ``<name>_code`` and ``<name>_label``."""

    name: str
    code: str
    label: str


MEASURE = CodeLabelPair("measure", "measure", "measure_2")
ADJUSTMENT = CodeLabelPair("adjustment_type", "tsest", "adjustment_type")
REGION = CodeLabelPair("region", "region", "region_2")
FREQUENCY = CodeLabelPair("freq", "freq", "frequency")
UNIT = CodeLabelPair("unit_measure", "unit_measure", "unit_of_measure")
MULTIPLIER = CodeLabelPair("unit_multiplier", "unit_mult", "unit_of_multiplier")
STATUS = CodeLabelPair("obs_status", "obs_status", "observation_status")


@dataclass(frozen=True)
class Dataset:
    """A long-format table of observations, keyed by series codes and period.

    ``annual`` datasets populate the year only for annual rows, so unexpected monthly rows never affect yearly figures.
    """

    name: str
    series: tuple[CodeLabelPair, ...]
    units: tuple[CodeLabelPair, ...]
    trailing: tuple[CodeLabelPair, ...] = ()
    annual: bool = False

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def staged_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def dim_table(self) -> str:
        return f"dim_{self.name}"

    @property
    def series_codes(self) -> list[str]:
        """The staged columns that identify a series."""
        return [f"{pair.name}_code" for pair in self.series]

    @property
    def raw_series_codes(self) -> list[str]:
        """The raw columns that identify a series."""
        return [pair.code for pair in self.series]

    @property
    def raw_columns(self) -> list[str]:
        """The raw table's columns, in source order."""
        return [
            *("structure", "structure_id", "structure_name", "action"),
            *_raw_column_names(self.series),
            *("time_period", "time_period_2", "obs_value", "observation_value"),
            *_raw_column_names((*self.units, STATUS)),
            *("obs_comment", "observation_comment"),
            *_raw_column_names(self.trailing),
        ]


def _raw_column_names(pairs: tuple[CodeLabelPair, ...]) -> list[str]:
    return [column for pair in pairs for column in (pair.code, pair.label)]


BUSINESS_STRUCTURE = Dataset(
    name="business_structure",
    series=(
        MEASURE,
        CodeLabelPair("employment_size", "it_emp_size", "employment_size"),
        CodeLabelPair("industry", "anzsic_2006", "industry"),
        CodeLabelPair("innovation_status", "innov_status", "innovation_status"),
        CodeLabelPair("region", "asgs_2016", "region"),
        CodeLabelPair("freq", "frequency", "frequency_2"),
    ),
    units=(UNIT,),
    annual=True,
)

BUSINESS_TURNOVER = Dataset(
    name="business_turnover",
    series=(
        MEASURE,
        CodeLabelPair("price_adjustment", "price_adjustment", "price_adjustment_2"),
        ADJUSTMENT,
        CodeLabelPair("industry", "industry", "industry_2"),
        REGION,
        FREQUENCY,
    ),
    units=(UNIT, MULTIPLIER),
)

LABOUR_FORCE = Dataset(
    name="labour_force",
    series=(
        MEASURE,
        CodeLabelPair("sex", "sex", "sex_2"),
        CodeLabelPair("age", "age", "age_2"),
        ADJUSTMENT,
        REGION,
        FREQUENCY,
    ),
    units=(UNIT, MULTIPLIER),
    trailing=(CodeLabelPair("decimals", "decimals", "decimals_2"),),
)

DATASETS = (BUSINESS_STRUCTURE, BUSINESS_TURNOVER, LABOUR_FORCE)
MONTHLY_DATASETS = (BUSINESS_TURNOVER, LABOUR_FORCE)
CODES_PER_SERIES = 6

# Union of the raw columns of all datasets, used as the schema for records from mixed deliveries.
ALL_RAW_COLUMNS = """
    structure structure_id structure_name action measure measure_2 it_emp_size employment_size anzsic_2006
    innov_status innovation_status asgs_2016 price_adjustment price_adjustment_2 sex sex_2 age age_2 tsest
    adjustment_type industry industry_2 region region_2 freq frequency frequency_2 time_period time_period_2
    obs_value observation_value unit_measure unit_of_measure unit_mult unit_of_multiplier obs_status
    observation_status obs_comment observation_comment decimals decimals_2
""".split()

# Source labels and codes that the marts use to filter series.
NATIONAL_REGION_CODE = "AUS"
NATIONAL_REGION = "Australia"
SEASONALLY_ADJUSTED = "Seasonally Adjusted"
UNADJUSTED = "Original"
ALL_PERSONS = "Persons"
TOTAL_CODE = "ALL"
INNOVATING_CODE = "Y"
BUSINESS_COUNT = "Number of businesses"
TURNOVER_INDEX = "Business Turnover Index"
TURNOVER_CHANGE = "Business Turnover Percentage Change"
UNEMPLOYMENT_RATE = "Unemployment rate"
PARTICIPATION_RATE = "Participation rate"
EMPLOYED_PERSONS = "Employed persons"
LABOUR_FORCE_PERSONS = "Labour Force"
