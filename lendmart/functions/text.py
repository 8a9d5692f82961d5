"""Text and column name normalization."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    btrim,
    concat_ws,
    expr,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    transform,
    translate,
    upper,
    when,
)

from lendmart.functions.columns import column_function

_WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


@column_function
def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` alone leaves tabs and non-breaking spaces."""
    return btrim(text, lit(_WHITE_SPACE))


@column_function
def fold(text: Column) -> Column:
    """Strip and lowercase a label for case-insensitive comparison."""
    return lower(strip(text))


@column_function
def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, so that identifiers with non-ASCII letters stay distinct."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, upper(text)).otherwise(
        translate(text, ascii_lowercase, ascii_uppercase)
    )


@column_function
def safe_name(text: Column) -> Column:
    """Convert a header to a snake_case name that needs no quoting: ``2016 Area`` becomes ``col_2016_area``."""
    snake_case = lower(
        array_join(regexp_extract_all(text, lit("[0-9A-Za-z]+"), 0), "_")
    )
    return regexp_replace(regexp_replace(snake_case, "^(?=[0-9])", "col_"), "^$", "col")


@column_function
def unique_names(names: Column) -> Column:
    """Append the first unused suffix to each duplicate name in an array: ``a, a, a_2`` becomes ``a, a_2, a_2_2``."""

    def append_unique(acc: Column, name: Column) -> Column:
        candidates = transform(
            sequence(lit(2), size(acc) + 2), lambda n: concat_ws("_", name, n)
        )
        unique_name = when(
            array_contains(acc, name), get(array_except(candidates, acc), 0)
        ).otherwise(name)
        return array_append(acc, unique_name)

    def rename_duplicates(input_names: Column) -> Column:
        renamed = aggregate(
            input_names, expr("CAST(array() AS array<string>)"), append_unique
        )
        return when(
            size(array_distinct(input_names)) < size(input_names), renamed
        ).otherwise(input_names)

    # Wrap ``names`` in a single-element array so that it is evaluated once rather than at every reference.
    return transform(array(names), rename_duplicates)[0]


@column_function
def column_names(headings: Column) -> Column:
    """Convert headers to sanitized, unique column names: ``MEASURE, Measure`` becomes ``measure, measure_2``."""
    return unique_names(transform(headings, safe_name))
