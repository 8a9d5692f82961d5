"""Column expressions for period parsing, month arithmetic and spreadsheet date parsing.

Month arithmetic uses a month index, ``12 * year + month - 1``, so that lags and window frames are plain integers.
"""

from __future__ import annotations

from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    btrim,
    coalesce,
    concat,
    date_add,
    expr,
    floor,
    instr,
    lit,
    octet_length,
    regexp_extract,
    substring,
    substring_index,
    to_date,
    trunc,
    try_to_date,
    when,
)

from lendmart.functions.columns import column_function
from lendmart.functions.numbers import is_number, to_int

# Supported date formats, tried in order: (regex to match, datetime pattern for its first capture group).
DATE_FORMS = (
    (
        r"(\d{4}-\d\d-\d\d)(?:[T ](?:\d\d?:\d\d.*|(?:\d\d){1,3}(?:[.,]\d+)?(?:Z|[+-][\d:]+)?))?",
        "yyyy-MM-dd",
    ),
    (r"(\d\d?-[A-Za-z]{3}-\d{4})", "d-MMM-yyyy"),
    (r"(\d\d? [A-Za-z]{3} \d{4})", "d MMM yyyy"),
    (r"(\d\d?/\d\d?/\d{4})", "d/M/yyyy"),
    (r"(\d\d?-\d\d?-\d{4})", "d-M-yyyy"),
    (r"(\d\d?/\d\d?/\d{4})", "M/d/yyyy"),
)
# Epoch for spreadsheet serial dates, and the valid year range for parsed cell dates.
SERIAL_ORIGIN = "1899-12-30"
PLAUSIBLE_YEARS = (1678, 2261)


@column_function
def month_floor(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


@column_function
def iso_date(day: Column) -> Column:
    """Format a date or timestamp as ``YYYY-MM-DD``."""
    return to_date(day).cast("string")


@column_function
def month_index(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


@column_function
def month_from_index(index: Column) -> Column:
    """Convert a month index to the first day of that month."""
    return add_months(expr("DATE '0001-01-01'"), index - 12)


@column_function
def month_from_parts(year: Column, month: Column) -> Column:
    """Return the first day of a month, or null outside years 1-9999. Months outside 1-12 roll over into other years."""
    index = year.cast("bigint") * 12 + month - 1
    return when(index.between(12, 10_000 * 12 - 1), month_from_index(index.cast("int")))


@column_function
def period_year(freq: Column, period: Column, *, annual_only: bool = False) -> Column:
    """Extract the year of an annual (``A``, ``2017``) or monthly (``M``, ``2017-03``) period; otherwise null."""
    text = when(freq == "A", period)
    return to_int(
        text if annual_only else text.when(freq == "M", substring_index(period, "-", 1))
    )


@column_function
def period_month(freq: Column, period: Column) -> Column:
    """Extract the month number of a monthly period, with no range check; null for other frequencies."""
    # Equivalent to ``split_part(period, '-', 2)``, which uses a regex and is several times slower.
    month_part = substring_index(
        substring_index(concat(period, lit("-")), "-", 2), "-", -1
    )
    return to_int(when(freq == "M", month_part))


@column_function
def strict_month_index(period: Column) -> Column:
    """Return the month index of a valid period in strict ``YYYY-MM`` format; otherwise null."""
    year = substring(period, 1, 4)
    month = substring(period, 6, 2)
    matches_format = (
        (btrim(period, lit(digits)) == "-")
        & (instr(period, "-") == 5)
        & (octet_length(period) == 7)
    )
    is_valid = matches_format & (year != "0000") & month.between("01", "12")
    return when(is_valid, year.try_cast("int") * 12 + month.try_cast("int") - 1)


@column_function
def parse_cell_date(
    kind: Column, text: Column, *, forms: tuple[tuple[str, str], ...] = DATE_FORMS
) -> Column:
    """Parse a trimmed cell as a serial date if numeric, otherwise with the first format that yields a valid date."""
    serial = text.try_cast("double")
    days = when(is_number(text) & (F.abs(serial) < 1e6), floor(serial).cast("int"))
    candidate_dates = [
        when(
            text.rlike(rf"\A{regex}\z"),
            try_to_date(regexp_extract(text, regex, 1), date_format),
        )
        for regex, date_format in forms
    ]
    parsed_date = when(
        kind == "number", date_add(expr(f"DATE '{SERIAL_ORIGIN}'"), days)
    ).when(kind.isin("date", "text"), coalesce(*candidate_dates))
    min_year, max_year = PLAUSIBLE_YEARS
    # Use a single comparison, because ``between`` would parse the text once per bound.
    return when(
        F.abs(F.year(parsed_date) - (min_year + max_year) / 2)
        <= (max_year - min_year) / 2,
        parsed_date,
    )
