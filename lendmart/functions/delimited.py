"""Column expressions for parsing and writing the CSV dialect of delivered files.

Fields are comma-delimited. A field enclosed in double quotes may contain commas, line breaks and doubled quotes.
Records end in LF, CRLF or the end of the text, and empty lines are ignored.

Text is first *masked*: quotes, and any commas and line feeds inside them, are replaced with escape sequences. All
remaining commas and line feeds are delimiters, so plain splits yield the records and fields. None of the regexes
backtrack, so parsing takes linear time and constant stack space for input of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    transform,
    when,
)

from lendmart.functions.columns import column_function

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Escape sequences start with a quote, and masked text has no other quotes, so they cannot collide with the data.
_COMMA, _LINE_FEED, _QUOTE = '"c', '"n', '"q'

_WHOLE_QUOTED_FIELD = r'(?<![^,\n])(?:"(?>[^"]*)")++(?=,|\r?\n|\z)'
_WELL_QUOTED = rf'\A(?>[^"]+|{_WHOLE_QUOTED_FIELD})*+\z'
_FIRST_RECORD = (
    rf'\A(?:\r?\n)*+((?>[^"\r\n]+|{_WHOLE_QUOTED_FIELD}|\r(?!\n))++)(?:\r?\n|\z)'
)


@column_function
def without_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


@column_function
def is_well_quoted(text: Column) -> Column:
    """Check whether every quote either encloses a whole field or is doubled inside a quoted field."""
    return text.rlike(_WELL_QUOTED)


@column_function
def first_record(text: Column) -> Column:
    """Return the first record, or null if there is none or its quoting is malformed."""
    return get(regexp_extract_all(text, lit(_FIRST_RECORD), 1), 0)


@column_function
def chunks(text: Column, *, records: int) -> Column:
    """Split correctly quoted text into chunks of the given number of records. The last chunk may be smaller."""
    record_pattern = r'(?>(?:\r?\n)*+(?>[^"\n]++|"[^"]*+")++\n?)'
    return regexp_extract_all(text, lit(rf"\G{record_pattern}{{1,{records}}}+"), 0)


@column_function
def mask(text: Column) -> Column:
    """Escape quotes and quoted delimiters in correctly quoted text, and normalize record terminators to LF."""

    def mask_segment(segment: Column, quotes_before: Column) -> Column:
        escaped = _replace(_replace(segment, ",", _COMMA), "\n", _LINE_FEED)
        return when(quotes_before % 2 == 1, escaped).otherwise(
            _replace(segment, "\r\n", "\n")
        )

    return array_join(transform(split(text, '"'), mask_segment), _QUOTE)


@column_function
def unmask(masked: Column) -> Column:
    """Restore the original text of a masked record or field."""
    return _replace(
        _replace(_replace(masked, _COMMA, ","), _LINE_FEED, "\n"), _QUOTE, '"'
    )


@column_function
def masked_records(text: Column) -> Column:
    """Split correctly quoted text into an array of masked records."""
    return array_remove(split(mask(text), "\n"), "")


@column_function
def count_fields(masked_record: Column) -> Column:
    return (
        octet_length(masked_record) - octet_length(_replace(masked_record, ",", "")) + 1
    )


@column_function
def field_values(masked_record: Column) -> Column:
    """Parse a masked record into untrimmed values. An empty field is null if unquoted and ``''`` if quoted."""

    def parse_field(field: Column) -> Column:
        unquoted = substring(field, len(_QUOTE) + 1, length(field) - 2 * len(_QUOTE))
        return when(field.startswith('"'), _replace(unmask(unquoted), '""', '"')).when(
            field != "", field
        )

    return transform(split(masked_record, ","), parse_field)


@column_function
def split_fields(record: Column) -> Column:
    """Return the ``field_values`` of an unmasked, correctly quoted record."""
    return field_values(mask(record))


@column_function
def split_headings(record: Column) -> Column:
    """Split a header record into its values, using ``''`` for empty headers."""
    return transform(split_fields(record), lambda header: coalesce(header, lit("")))


@column_function
def join_fields(values: Column) -> Column:
    """Serialize a string array as a CSV record with minimal quoting; the inverse of ``split_fields``."""

    def format_field(value: Column) -> Column:
        quoted = concat(lit('"'), _replace(value, '"', '""'), lit('"'))
        return when(value.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(value)

    return array_join(transform(values, format_field), ",", "")


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))
