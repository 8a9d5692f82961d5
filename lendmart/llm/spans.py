"""Column expressions that locate, combine and replace text spans.

A span is a struct of zero-based code point offsets, ``start`` (inclusive) and ``end`` (exclusive). All operations are
subquadratic in both text length and number of spans.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    cbrt,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def tail(values: Column, offset: int = 1) -> Column:
    """Drop the first ``offset`` elements. Zipping the result with the input pairs each element with a later one."""
    return F.slice(values, offset + 1, size(values))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array of non-negative integers, using addition or ``greatest``.

    ``aggregate`` copies its accumulator at every step, so small blocks are scanned independently and then offset by
    the totals of the preceding blocks.
    """

    def scan_block(block: Column) -> Column:
        def append_total(acc: Column, value: Column) -> Column:
            return concat(acc, F.array(combine(element_at(acc, -1), value)))

        return aggregate(block, F.array(lit(0)), append_total)

    def scan_blocks(array: Column) -> Column:
        block_size = cbrt(size(array)).cast("int") + 16
        block_starts = sequence(lit(1), greatest(size(array), lit(1)), block_size)
        return transform(
            block_starts, lambda start: scan_block(F.slice(array, start, block_size))
        )

    def offset_blocks(blocks: Column) -> Column:
        offsets = F.slice(
            scan_block(transform(blocks, lambda block: element_at(block, -1))),
            1,
            size(blocks),
        )
        return zip_with(
            blocks,
            offsets,
            lambda block, offset: transform(tail(block), lambda x: combine(offset, x)),
        )

    return flatten(let(let(values, scan_blocks), offset_blocks))


def find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as (start, end, value). The pattern must not match the empty string."""

    def make_span(end: Column, value: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)),
            operator.add,
        )
        return when(size(values) > 0, zip_with(ends, values, make_span)).otherwise(
            F.array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def make_finding(start: Column, end: Column, kind: str) -> Column:
    """Build a finding: a span labelled with its ``kind``. Findings sort by position."""
    return struct(start.alias("start"), end.alias("end"), lit(kind).alias("kind"))


def regex_findings(
    text: Column,
    kind: str,
    pattern: str,
    is_valid: Callable[[Column], Column] | None = None,
) -> Column:
    """Return a finding for each valid regex match. Invalid matches are dropped and their text is not searched again."""
    matches = find_matches(text, pattern)
    if is_valid:
        matches = F.filter(matches, lambda match: is_valid(match["value"]))
    return transform(
        matches, lambda match: make_finding(match["start"], match["end"], kind)
    )


def sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset only, preserving the input order of ties."""
    indexed = transform(
        spans,
        lambda span, index: struct(
            span["start"], index.alias("at"), span.alias("span")
        ),
    )
    return sort_array(indexed)["span"]


def filter_uncovered(extra: Column, known: Column) -> Column:
    """Return the ``extra`` findings not contained in a ``known`` finding or in a longer or earlier extra finding."""

    def add_sort_keys(spans: Column, is_extra: bool) -> Column:
        def make_entry(span: Column, index: Column) -> Column:
            key = struct(span["start"], -span["end"], lit(is_extra), index)
            return struct(
                key.cast("struct<a:int,b:int,is_extra:boolean,c:int>").alias("order"),
                span.alias("span"),
            )

        return transform(spans, make_entry)

    def sweep(sorted_entries: Column) -> Column:
        def keep_if_uncovered(entry: Column, max_end: Column) -> Column:
            return when(
                entry["order"]["is_extra"] & (entry["span"]["end"] > max_end),
                entry["span"],
            )

        return F.filter(
            zip_with(
                sorted_entries,
                _running_max_end(sorted_entries["span"]),
                keep_if_uncovered,
            ),
            lambda span: span.isNotNull(),
        )

    return let(
        sort_array(concat(add_sort_keys(known, False), add_sort_keys(extra, True))),
        sweep,
    )


def to_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 so that ``fixed_width_substring`` can seek to an offset without scanning from the start."""
    return encode(text, "UTF-32")


def fixed_width_substring(utf32: Column, start: Column, end: Column) -> Column:
    """Return the code points from ``start`` to ``end`` of text encoded with ``to_fixed_width``."""
    # The decoder strips a leading byte order mark, so prepend one to preserve any BOM in the text itself.
    with_bom = concat(
        lit(codecs.BOM_UTF32_BE), substring(utf32, 4 * start + 1, 4 * (end - start))
    )
    return decode(with_bom, "UTF-32")


def replace_findings(text: Column, findings: Column) -> Column:
    """Replace each finding with ``[KIND]``. Overlapping findings are merged and take the kind of the first."""

    def redact(utf32: Column, sorted_spans: Column) -> Column:
        def build_fragment(span: Column, max_end: Column) -> Column:
            suffix = when(
                span.isNull(),
                fixed_width_substring(utf32, max_end, shiftright(length(utf32), 2)),
            )
            return suffix.when(
                span["start"] >= max_end,
                concat(
                    fixed_width_substring(utf32, max_end, span["start"]),
                    placeholder(span),
                ),
            )

        return array_join(
            zip_with(sorted_spans, _running_max_end(sorted_spans), build_fragment), ""
        )

    def redact_if_needed(sorted_spans: Column) -> Column:
        return when(
            size(sorted_spans) > 0,
            let(to_fixed_width(text), lambda utf32: redact(utf32, sorted_spans)),
        ).otherwise(text)

    return let(sort_array(findings), redact_if_needed)


def replacement_edits(findings: Column) -> Column:
    """Return disjoint (start, end, replacement) edits equivalent to ``replace_findings``."""

    def make_edit(span: Column, max_end: Column) -> Column:
        replacement = (
            when(span["start"] >= max_end, placeholder(span))
            .otherwise("")
            .alias("replacement")
        )
        start = greatest(span["start"], max_end).alias("start")
        return when(
            span["end"] > max_end, struct(start, span["end"].alias("end"), replacement)
        )

    edits = let(
        sort_array(findings),
        lambda spans: zip_with(spans, _running_max_end(spans), make_edit),
    )
    return F.filter(edits, lambda edit: edit.isNotNull())


def placeholder(span: Column) -> Column:
    return concat(lit("["), upper(span["kind"]), lit("]"))


def format_findings(findings: Column) -> Column:
    """Format findings as comma-separated ``kind:start:end`` entries."""
    formatted = transform(
        findings, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _running_max_end(sorted_spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return concat(F.array(lit(0)), prefix_scan(sorted_spans["end"], greatest))
