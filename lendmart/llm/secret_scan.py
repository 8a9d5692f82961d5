"""Detect passwords, keys and tokens in text using known patterns and entropy.

Long contiguous strings are candidates. A sliding window moves over each run of a character class, updating character
counts and Shannon entropy incrementally, so a high-entropy substring is detected even inside a long, low-entropy
string. An allowlist suppresses false positives. The whole scan is a single column expression.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    exists,
    get,
    inline_outer,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from lendmart.llm.corpus import document_id, text_or_empty
from lendmart.llm.spans import (
    sort_by_start,
    make_finding,
    regex_findings,
    let,
    find_matches,
    filter_uncovered,
)

KNOWN_KINDS = ("assign", "access", "hex")
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
_HEX = r"[0-9a-f]{24,}"
# Sums of c * log2(c) use fixed-point integers so that incremental updates do not accumulate rounding error.
_FIXED_POINT_SCALE = 1 << 30


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet whose runs are flagged if any ``window`` has at least ``min_bits`` of entropy per character."""

    alphabet: str
    window: int
    min_bits: float


# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=24, min_bits=3.1),
    CharacterClass(string.ascii_uppercase + string.digits, window=20, min_bits=3.5),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=24, min_bits=4.0
    ),
)

ALLOWLIST_PATTERNS = (
    r"^(?:[A-Z]?[a-z/_-]*+[0-9]*+[a-z/_-]*+|[A-Z/_-]*+[0-9]*+)$",  # single-case words with at most one number
    r"^(?:[A-Z]{0,5}+[a-z]{2,}+[0-9]*+|As|By|Id|In|Is|Of|On|To)++$",  # camel case identifiers
    r"^/*+(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]++)(?:[/_+-]++[A-Z]*+[a-z]*+[0-9]*+|[A-Z][a-z]{2,}+[0-9]*+)++$",  # paths
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # Subresource Integrity hashes
    r"(?i)example|placeholder|changeme|abcdefgh|0123456789",  # placeholders and sequential characters
)


def peak_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy in bits per character. The run must be at least one window long."""
    window = char_class.window
    weights = [count * math.log2(count or 1) for count in range(window + 1)]
    deltas = array(
        *(
            lit(round(_FIXED_POINT_SCALE * (curr - prev))).cast("long")
            for prev, curr in zip(weights, weights[1:])
        )
    )

    def make_state(counts: Column, weight: Column, min_weight: Column) -> Column:
        return struct(
            counts.alias("counts"), weight.alias("weight"), min_weight.alias("lightest")
        )

    def find_min_weight(symbols: Column) -> Column:
        def advance_window(acc: Column, index: Column) -> Column:
            counts, incoming = acc["counts"], symbols[index]
            outgoing = coalesce(get(symbols, index - window), lit(-1))
            decrement = when(outgoing >= 0, deltas[counts[outgoing] - 1]).otherwise(0)
            weight = acc["weight"] + when(
                incoming != outgoing, deltas[counts[incoming]] - decrement
            ).otherwise(0)
            new_counts = transform(
                counts,
                lambda n, i: n
                + (i == incoming).cast("int")
                - (i == outgoing).cast("int"),
            )
            return make_state(
                new_counts,
                weight,
                least(acc["lightest"], when(index >= window - 1, weight)),
            )

        zero_counts = array_repeat(lit(0), len(char_class.alphabet))
        initial_state = make_state(
            zero_counts, lit(0).cast("long"), lit(None).cast("long")
        )
        return aggregate(
            sequence(lit(0), size(symbols) - 1), initial_state, advance_window
        )["lightest"]

    all_symbols = transform(
        split(run, ""), lambda char: instr(lit(char_class.alphabet), char) - 1
    )
    return math.log2(window) - let(all_symbols, find_min_weight) / (
        window * _FIXED_POINT_SCALE
    )


def find_known_secrets(text: Column) -> Column:
    """Find credential assignments, access key ids and long hex strings, ordered by start, then kind."""

    def is_long_enough(assignment: Column) -> Column:
        return length(regexp_extract(assignment, _ASSIGNMENT, 2)) >= _MIN_ASSIGNED_CHARS

    findings = concat(
        regex_findings(text, "assign", _ASSIGNMENT, is_long_enough),
        regex_findings(text, "access", _ACCESS_KEY),
        regex_findings(text, "hex", _HEX),
    )
    return sort_by_start(findings)


def find_high_entropy_strings(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> Column:
    """Return ``entropy`` findings for candidates that have a high-entropy window and match no ``allowed`` pattern."""

    def has_high_entropy_run(candidate: Column, char_class: CharacterClass) -> Column:
        runs = regexp_extract_all(
            candidate,
            lit(f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"),
            0,
        )
        return exists(
            runs, lambda run: peak_entropy(run, char_class) >= char_class.min_bits
        )

    def is_secret(match: Column) -> Column:
        case_expr = when(lit(False), False)
        for pattern in allowed:
            case_expr = case_expr.when(match["value"].rlike(pattern), False)
        for char_class in classes:
            case_expr = case_expr.when(
                has_high_entropy_run(match["value"], char_class), True
            )
        return case_expr.otherwise(False)

    char_regex = (
        "["
        + re.escape("".join(sorted({char for cc in classes for char in cc.alphabet})))
        + "]"
    )
    candidates = find_matches(
        text,
        f"(?<!{char_regex}){char_regex}{{{min(cc.window for cc in classes)},}}+={{0,2}}",
    )
    return transform(
        F.filter(candidates, is_secret),
        lambda match: make_finding(match["start"], match["end"], "entropy"),
    )


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Return each row's ``doc_id``, pattern matches (``known``) and additional entropy findings (``discovered``).

    Both are arrays of (start, end, kind), empty for null or empty text. The allowlist never suppresses a known pattern.
    Rows with null or duplicate ids are preserved, other columns are ignored, and empty input gives an empty result.
    """
    text = text_or_empty()

    def add_entropy_findings(known: Column) -> Column:
        discovered = filter_uncovered(
            find_high_entropy_strings(text, classes, allowed), known
        )
        return array(struct(known.alias("known"), discovered.alias("discovered")))

    return docs.select(
        document_id(), inline_outer(let(find_known_secrets(text), add_entropy_findings))
    )
