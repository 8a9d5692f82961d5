"""Strict number parsing, and decimal arithmetic that stays exact where Spark's operators would round."""

from __future__ import annotations

import string
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    exists,
    greatest,
    least,
    lit,
    ltrim,
    struct,
    try_divide,
    when,
)

from lendmart.functions.columns import column_function

_DIGITS = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_EXPONENT = r"(?:[eE][+-]?+[0-9]++)?+"
_NUMBER = rf"\A *+[+-]?+{_DIGITS}{_EXPONENT} *+\z"
# A cast treats ``0e99`` as an overflow and expands ``1e-999999999`` digit by digit, so both are special-cased.
_ZERO_WITH_EXPONENT = r"(?:0++\.?+0*+|\.0++)[eE][+-]?+[0-9]++"
_CASTABLE = (
    rf"\A *+[+-]?+(?!{_ZERO_WITH_EXPONENT}){_DIGITS}(?:[eE][+-]?+0*[0-9]{{1,4}})? *+\z"
)
_ZERO_OR_UNDERFLOW = rf"\A *+[+-]?+(?:{_ZERO_WITH_EXPONENT}|{_DIGITS}[eE]-[0-9]++) *+\z"

# The unscaled value of a decimal(38,10) fits in three base-10^13 limbs.
_UNITS_PER_ONE = 10**10
_LIMB = 10**13


@column_function
def is_number(text: Column) -> Column:
    """Check whether space-trimmed text consists of ASCII digits with an optional sign, decimal point and exponent.

    Spark's casts are more permissive: they also accept ``NaN``, ``12d``, tabs and non-ASCII digits.
    """
    return text.rlike(_NUMBER)


@column_function
def to_decimal(text: Column, *, precision: int = 38, scale: int = 10) -> Column:
    """Parse text as a decimal, rounding half away from zero. Return null on invalid input or overflow."""
    numeric_text = when(_has_only_chars(text) | text.rlike(_CASTABLE), text).when(
        text.rlike(_ZERO_OR_UNDERFLOW), "0"
    )
    return numeric_text.try_cast(f"decimal({precision},{scale})")


@column_function
def to_int(text: Column) -> Column:
    """Parse text as an int, rounding half away from zero: ``2.5`` becomes 3, whereas a plain cast returns null."""
    rounded = to_decimal(text, precision=10, scale=0)
    return when(_has_only_chars(text, string.digits), text.try_cast("int")).otherwise(
        rounded.try_cast("int")
    )


@column_function
def to_double(text: Column) -> Column:
    """Parse text as a double. Return null for invalid or non-finite values."""
    number = text.try_cast("double")
    return when(
        (_has_only_chars(text) | is_number(text)) & (F.abs(number) < float("inf")),
        number,
    )


def _has_only_chars(text: Column, allowed_chars: str = string.digits + ".-") -> Column:
    """Check whether text has only characters that casts parse strictly. This fast path spares most values a regex."""
    return ltrim(text, lit(allowed_chars)) == ""


@column_function
def rounded_quotient(numerator: Column, denominator: Column, *, scale: int) -> Column:
    """Return the quotient as ``decimal(18, scale)``, rounding half away from zero exactly once.

    Decimal ``/`` already rounds, and double rounding can be off by one in the last place. Truncating to one extra
    decimal place before rounding avoids this.
    """
    scale_factor = Decimal(10 ** (scale + 1))
    truncated = call_function("div", numerator * lit(scale_factor), denominator)
    return (truncated * lit(1 / scale_factor)).cast(f"decimal(18,{scale})")


@column_function
def exact_product(total: Column, rate: Column) -> Column:
    """Multiply a scale-2 total by a scale-10 rate, preserving all 12 decimal places.

    Spark would reduce the product's scale to 6 because its precision exceeds 38. Splitting the total into billions and
    a remainder keeps each partial product within that limit.
    """
    billion = lit(10**9)
    billions = call_function("div", total, billion).cast("decimal(18,0)")
    remainder = (total % billion).cast("decimal(11,2)")
    return (billions * (rate * billion).cast("decimal(19,1)")).cast(
        "decimal(37,12)"
    ) + remainder * rate


@column_function
def percentage(minuend: Column, subtrahend: Column, base: Column) -> Column:
    """Return ``100 * (minuend - subtrahend) / base`` as a double, or null if ``base`` is zero."""
    return try_divide(
        (minuend.cast("double") - subtrahend.cast("double")) * 100, base.cast("double")
    )


@column_function
def percentage_differs(
    stated: Column, minuend: Column, subtrahend: Column, base: Column, *, by: Decimal
) -> Column:
    """Check whether ``stated`` differs from the computed percentage by more than ``by`` (scale-10 inputs, base > 0).

    Published figures often fall exactly on the tolerance boundary, where floating-point comparison is unreliable.
    Doubles are used only when the margin far exceeds their rounding error; other cases use exact integer arithmetic.
    """
    p, m, s, b = (value.cast("double") for value in (stated, minuend, subtrahend, base))
    excess = F.abs(100 * (m - s) - p * b) - float(by) * b
    is_conclusive = F.abs(excess) > 1e-9 * (
        100 * (F.abs(m) + F.abs(s)) + F.abs(p * b) + b
    )

    def compare_exact(limbs: Column) -> Column:
        def exceeds_tolerance(sign: int) -> Column:
            terms = [lit(0)] * 5
            for i in range(3):
                scaled_diff = (limbs["m"][i] - limbs["s"][i]) * (
                    sign * 100 * _UNITS_PER_ONE
                )
                terms[i] += scaled_diff - limbs["b"][i] * int(by * _UNITS_PER_ONE)
                for j in range(3):
                    terms[i + j] -= sign * limbs["p"][i] * limbs["b"][j]
            return _is_positive(terms)

        return exceeds_tolerance(1) | exceeds_tolerance(-1)

    operands = struct(
        *(
            _split_into_limbs(value).alias(name)
            for name, value in zip("pmsb", (stated, minuend, subtrahend, base))
        )
    )
    return when(is_conclusive, excess > 0).when(
        ~is_conclusive, exists(array(operands), compare_exact)
    )


def _split_into_limbs(value: Column) -> Column:
    low = value % (_LIMB // _UNITS_PER_ONE) * _UNITS_PER_ONE
    middle = call_function(
        "div", value % (_LIMB**2 // _UNITS_PER_ONE), lit(_LIMB // _UNITS_PER_ONE)
    )
    high = call_function("div", value, lit(_LIMB**2 // _UNITS_PER_ONE))
    return array(*(limb.cast("decimal(13,0)") for limb in (low, middle, high)))


def _is_positive(terms: list[Column]) -> Column:
    """Check whether the sum of ``terms[i] * _LIMB**i`` is positive. Each term must be below 10^28 in magnitude."""
    # Clamp the running total to avoid overflow; at this magnitude, lower-order terms cannot change its sign.
    limit, total = lit(10**17), lit(0)
    for term in reversed(terms):
        total = greatest(-limit, least(total, limit)).cast(
            "decimal(18,0)"
        ) * _LIMB + term.cast("decimal(28,0)")
    return total > 0
