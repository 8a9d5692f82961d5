"""Detect personal data (PII) using regexes and context patterns bootstrapped from the corpus.

Email addresses, IP addresses, card numbers and phone numbers are matched by regex and serve as *seeds*. A *pattern* is
the one or two words before or after an identifier. Patterns and identifiers form a bipartite graph that is scored
iteratively, as in Snowball (Agichtein and Gravano, 2000): patterns are scored from their adjacent identifiers, and
identifiers from their surrounding patterns. Trusted patterns then flag identifiers in formats the seed regexes miss.

Only built-in DataFrame functions are used. Identifier mentions are shuffled, but document texts are not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode_outer,
    forall,
    format_string,
    greatest,
    inline,
    lit,
    lower,
    product,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from lendmart.llm.corpus import (
    join_on_row_key,
    to_keyed_rows,
    skew_safe_join,
    row_key,
    text_or_empty,
)
from lendmart.llm.spans import (
    fixed_width_substring,
    make_finding,
    regex_findings,
    to_fixed_width,
    let,
    find_matches,
    replace_findings,
    tail,
    filter_uncovered,
)
from lendmart.operators import skew
from lendmart.sources.storage import checkpoint

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"

# Lookbehinds and possessive quantifiers prevent quadratic time and stack overflows on long runs; matches are unchanged.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Matches a token containing a digit or "@", plus any adjacent digit groups.
_CANDIDATE = (
    r"(?<![\p{L}\p{N}_@./+-])(?:\([0-9]++\)\x20?)?"
    r"[\p{L}_./+-]*+[0-9@][\p{L}\p{N}_@./+-]*+(?:(?<=[0-9])\x20[0-9][0-9.-]*+)*+"
)
_MIN_CANDIDATE_CHARS = 6
_CONTEXT_WORD = r"\p{L}+"
_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds that determine when a pattern is trusted.

    A pattern's confidence is ``sum(scores) / (count + doubt)`` over its distinct identifiers. ``doubt`` is a smoothing
    term, so a pattern needs support from several identifiers. In addition, at least ``min_specificity`` of the phrase's
    occurrences in the corpus must be adjacent to an identifier, which excludes stop words such as "the". A discovered
    identifier scores at most ``decay``, so confidence decreases with each hop from the seeds, up to ``max_hops`` hops.
    """

    min_confidence: float = 0.6
    doubt: float = 1.5
    min_specificity: float = 0.2
    decay: float = 0.95
    max_hops: int = 5


def seed_findings(text: Column) -> Column:
    """Return regex-detected PII as an array of (start, end, kind), ordered by kind and then by start."""

    def extract_digits(value: Column) -> Column:
        return regexp_replace(value, "[^0-9]", "")

    def is_valid_ip(value: Column) -> Column:
        return forall(
            split(value, r"\."),
            lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
        )

    def is_valid_card(value: Column) -> Column:
        return when(
            F.length(extract_digits(value)).between(16, 19),
            _passes_luhn(extract_digits(value)),
        ).otherwise(False)

    findings = concat(
        regex_findings(text, "email", _EMAIL),
        regex_findings(text, "ip", _IP, is_valid_ip),
        regex_findings(text, "card", _CARD, is_valid_card),
        regex_findings(
            text,
            "phone",
            _PHONE,
            lambda value: F.length(extract_digits(value)).between(8, 15),
        ),
    )
    return _if_any_identifier(text, findings)


def find_personal_data(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``known`` seeds, and identifiers ``discovered`` by trusted patterns.

    Both are arrays of (start, end, kind), empty for a null or empty text. Duplicate texts add no support to a pattern.
    Rows with null or duplicate ids each get a result. Other columns are ignored. Empty input produces empty output.
    """
    scanned = _scan_mentions(docs)
    seeds = F.filter(col("mentions.span"), lambda span: span["kind"] != DISCOVERED_KIND)
    findings = _with_discovered_identifiers(
        scanned.select("row_key", seeds.alias("known")), docs, scanned, settings
    )
    return findings.select("row_key.doc_id", "known", "discovered")


def redact_personal_data(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return all rows with each finding replaced by a placeholder such as ``[EMAIL]``.

    Overlapping findings are merged into one placeholder. Null texts, duplicate rows and other columns are preserved.
    """
    rows = _with_discovered_identifiers(
        to_keyed_rows(docs), docs, _scan_mentions(docs), settings
    )
    text = col("row.text")
    redacted = replace_findings(text, concat(seed_findings(text), "discovered"))
    return rows.select(col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def learn_trusted_patterns(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return the ``wording`` (e.g. ``call me _``) and ``confidence`` of each trusted pattern, for review."""
    pattern_mentions = _explode_patterns(_scan_mentions(docs))
    wordings = pattern_mentions.select("pattern", "wording").distinct()
    return wordings.join(
        _bootstrap_patterns(docs, pattern_mentions, settings), "pattern"
    ).drop("pattern")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, pos: Column) -> Column:
        value = digit.cast("int") * (1 + pos % 2)
        return when(value > 9, value - 9).otherwise(value)

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _if_any_identifier(text: Column, findings: Column) -> Column:
    return when(text.rlike("[0-9@]"), findings).otherwise(array())


def _context_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_CONTEXT_WORD), 0)


def _scan_mentions(docs: DataFrame) -> DataFrame:
    """Extract each row's ``mentions``: seeds and other candidates, each with its value hash and surrounding text."""
    text = text_or_empty()

    def to_trimmed_span(match: Column) -> Column:
        length = F.length(rtrim(match["value"], lit("./+-")))
        return make_finding(match["start"], match["start"] + length, DISCOVERED_KIND)

    def append_candidates(seeds: Column) -> Column:
        tokens = transform(find_matches(text, _CANDIDATE), to_trimmed_span)
        candidates = F.filter(
            tokens, lambda span: span["end"] - span["start"] >= _MIN_CANDIDATE_CHARS
        )
        return concat(seeds, filter_uncovered(candidates, seeds))

    def build_mention(fixed_text: Column, span: Column) -> Column:
        start, end = span["start"], span["end"]
        return struct(
            span.alias("span"),
            xxhash64(lower(fixed_width_substring(fixed_text, start, end))).alias(
                "instance"
            ),
            fixed_width_substring(
                fixed_text, greatest(start - _CONTEXT_CHARS, lit(0)), start
            ).alias("before"),
            fixed_width_substring(fixed_text, end, end + _CONTEXT_CHARS).alias("after"),
        )

    spans = let(seed_findings(text), append_candidates)
    mentions = let(
        to_fixed_width(text),
        lambda fixed_text: transform(
            spans, lambda span: build_mention(fixed_text, span)
        ),
    )
    return checkpoint(
        docs.select(row_key(), _if_any_identifier(text, mentions).alias("mentions"))
    )


def _explode_patterns(scanned: DataFrame) -> DataFrame:
    """Return one row per mention and context pattern, with up to four patterns per mention."""

    def build_pattern(template: str, *words: Column) -> Column:
        phrase = concat(words[0], lit(" "), words[1]) if len(words) > 1 else words[0]
        return struct(
            phrase.alias("words"), format_string(template, phrase).alias("wording")
        )

    left = [try_element_at("before", lit(pos)) for pos in (-2, -1)]
    right = [try_element_at("after", lit(pos)) for pos in (1, 2)]
    patterns = array(
        build_pattern("%s _", *left),
        build_pattern("%s _", left[1]),
        build_pattern("_ %s", right[0]),
        build_pattern("_ %s", *right),
    )
    return (
        scanned.select("row_key", inline("mentions"))
        .withColumns({side: _context_words(col(side)) for side in ("before", "after")})
        .select("row_key", "span", "instance", inline(patterns))
        .filter(col("words").isNotNull())
        .withColumns({"pattern": xxhash64("wording"), "phrase": xxhash64("words")})
    )


def _count_phrases(docs: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Count unigrams and bigrams in the corpus, filtering to ``target_phrases`` if it is small enough to broadcast."""

    def build_ngrams(words: Column) -> Column:
        return concat(
            words,
            zip_with(
                words,
                tail(words),
                lambda word, next_word: concat(word, lit(" "), next_word),
            ),
        )

    ngrams = docs.select(
        explode_outer(let(_context_words(text_or_empty()), build_ngrams)).alias("words")
    )
    hashed = ngrams.select(xxhash64("words").alias("phrase"))
    if target_phrases.count() <= skew.MAX_BROADCAST_ENTRIES:
        hashed = hashed.join(
            broadcast(target_phrases.select("phrase")), "phrase", "left_semi"
        )
    return hashed.groupBy("phrase").agg(count("*").alias("occurrences"))


def _build_candidate_edges(
    docs: DataFrame, pattern_mentions: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return the graph edges (pattern, instance, is_seed) for patterns with enough support and specificity."""
    is_seed = bool_or(col("span.kind") != DISCOVERED_KIND).alias("is_seed")
    edges = checkpoint(
        pattern_mentions.groupBy("pattern", "phrase", "instance").agg(
            is_seed, count("*").alias("mentions")
        )
    )
    totals = edges.groupBy("pattern", "phrase").agg(
        count("*").alias("n"), F.sum("mentions").alias("mentions")
    )
    supported = checkpoint(
        totals.filter(col("n") / (col("n") + settings.doubt) >= settings.min_confidence)
    )
    phrase_counts = _count_phrases(docs, supported)
    is_specific = col("mentions") >= settings.min_specificity * col("occurrences")
    specific = supported.join(phrase_counts, "phrase").filter(is_specific)
    candidate_edges = skew_safe_join(
        edges, checkpoint(specific.select("pattern")), "pattern", "instance"
    )
    return checkpoint(candidate_edges.select("pattern", "instance", "is_seed"))


def _bootstrap_patterns(
    docs: DataFrame, pattern_mentions: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Alternately score patterns and identifiers, and return the trusted (pattern, confidence) rows.

    Stops when no pattern is added or ``max_hops`` is reached.
    """
    edges = _build_candidate_edges(docs, pattern_mentions, settings)
    seed_scores = edges.select(
        "pattern", lit(1).alias("n"), col("is_seed").cast("double").alias("score")
    )
    non_seed_edges = edges.filter(~col("is_seed"))

    def score_patterns(scores: DataFrame) -> DataFrame:
        scored = scores.groupBy("pattern").agg(
            (F.sum("score") / (F.sum("n") + settings.doubt)).alias("confidence")
        )
        return checkpoint(
            scored.filter(F.round("confidence", 9) >= settings.min_confidence)
        )

    def score_instances(patterns: DataFrame) -> DataFrame:
        score = settings.decay * (1 - product(1 - col("confidence")))
        trusted_edges = skew_safe_join(non_seed_edges, patterns, "pattern", "instance")
        return checkpoint(trusted_edges.groupBy("instance").agg(score.alias("score")))

    trusted = score_patterns(seed_scores)
    n_trusted = 0
    for _ in range(settings.max_hops - 1):
        prev_n_trusted = n_trusted
        n_trusted = trusted.count()
        if n_trusted == prev_n_trusted:
            break
        scored_edges = skew_safe_join(
            non_seed_edges, score_instances(trusted), "instance", "pattern"
        )
        trusted = score_patterns(
            seed_scores.unionByName(
                scored_edges.select("pattern", lit(0).alias("n"), "score")
            )
        )
    return trusted


def _with_discovered_identifiers(
    rows: DataFrame, docs: DataFrame, scanned: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    pattern_mentions = _explode_patterns(scanned)
    candidates = pattern_mentions.filter(col("span.kind") == DISCOVERED_KIND).select(
        "row_key", "span", "pattern"
    )
    matched = checkpoint(
        skew_safe_join(
            candidates,
            _bootstrap_patterns(docs, pattern_mentions, settings),
            "pattern",
            "row_key",
        )
    )
    spans_by_row = matched.groupBy("row_key").agg(
        sort_array(collect_set("span")).alias("discovered")
    )
    joined = join_on_row_key(rows, spans_by_row, matched.count(), "left")
    return joined.withColumn("discovered", coalesce("discovered", array()))
