"""Score document quality without labels, using weak supervision from heuristic rules.

Each rule votes good or bad, or abstains. Expectation-maximisation (EM) uses the agreement between rules to estimate
each rule's accuracy on good and on bad documents (Dawid and Skene, 1979), and documents are filtered on their posterior
probability of being good. Unlike requiring every rule to pass, this prevents one noisy rule from rejecting a document.

Signals and scores are column expressions, so documents are never shuffled. Fitting needs only the document count for
each vote combination, of which there are at most ``3 ** n_rules``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    exp,
    get,
    least,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from lendmart.llm.corpus import document_id, text_or_empty
from lendmart.llm.spans import let, tail
from lendmart.sources.storage import checkpoint

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
GOOD, ABSTAIN, BAD = 1, 0, -1

_WORD = r"[^\x20\x09-\x0D]+"
_REPEAT_WINDOW = 3
_POSITION_BITS = 31
_MAX_STEPS = 500
_TOLERANCE = 1e-7
# Prior pseudo-counts of correct and incorrect votes, per rule and document class.
_PRIOR_RIGHT, _PRIOR_WRONG = 2.0, 0.5


@dataclass(frozen=True)
class QualityRule:
    """A rule that votes GOOD if ``measure(signals)`` is at most ``good``, BAD if above ``bad``, and else abstains."""

    name: str
    measure: Callable[[Column], Column]
    good: float
    bad: float

    def vote(self, signals: Column) -> Column:
        value = self.measure(signals)
        return (
            when(value > self.bad, BAD)
            .when(value <= self.good, GOOD)
            .otherwise(ABSTAIN)
        )


def _ratio(numerator: str, denominator: str) -> Callable[[Column], Column]:
    return lambda signals: try_divide(signals[numerator], signals[denominator])


RULES = (
    QualityRule("symbols", _ratio("n_symbols", "n_words"), good=0.02, bad=0.1),
    QualityRule(
        "non_letters", _ratio("n_non_letters", "word_chars"), good=0.1, bad=0.2
    ),
    QualityRule(
        "letterless_words", _ratio("n_letterless_words", "n_words"), good=0.05, bad=0.2
    ),
    QualityRule("capitals", _ratio("n_capitals", "word_chars"), good=0.1, bad=0.3),
    QualityRule(
        "punctuation_runs", _ratio("n_punctuation_runs", "n_words"), good=0.02, bad=0.1
    ),
    QualityRule(
        "repeated_phrases", _ratio("n_repeat_words", "n_words"), good=0.1, bad=0.3
    ),
    QualityRule("stuttering", _ratio("n_stutters", "n_words"), good=0.05, bad=0.15),
    QualityRule("repeated_lines", _ratio("n_dup_lines", "n_lines"), good=0.1, bad=0.3),
    QualityRule(
        "endless_sentences",
        lambda signals: signals["n_words"] / (signals["n_sentences"] + 1),
        good=40,
        bad=80,
    ),
    QualityRule(
        "odd_word_length",
        lambda signals: F.abs(_ratio("word_chars", "n_words")(signals) - 6.5),
        good=3,
        bad=4,
    ),
)


def text_signals(text: Column) -> Column:
    """Return a struct of quality signal counts for a non-null text. Words are delimited by ASCII whitespace."""

    def compute_signals(parsed: Column) -> Column:
        def count_matches(pattern: str) -> Column:
            return regexp_count(parsed["outline"], lit(pattern))

        words, lines = parsed["words"], parsed["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_non_letters": count_matches(r"[^\s\p{L}\p{M}]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_letterless_words": count_matches(r"(?<!\S)[^\s\p{L}]++(?!\S)"),
            "n_punctuation_runs": count_matches(r"[!?#*$%&|<>]{2,}"),
            "n_sentences": count_matches(r"[.!?](?!\S)"),
            "n_stutters": size(F.filter(tail(words), lambda word, i: word == words[i])),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    parsed_text = struct(
        regexp_extract_all(text, lit(_WORD), 0).alias("words"),
        F.filter(
            split(text, "\n"), lambda line: ltrim(line, lit(" \t\v\f\r")) != ""
        ).alias("lines"),
        # Collapse each run of lowercase ASCII words to one letter so the regexes scan much less text.
        regexp_replace(text, "[a-z][a-z ]*[a-z]", "a").alias("outline"),
    )
    return let(parsed_text, compute_signals)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once in the text.

    Trigrams are first compared by hash, packed into the high bits above their position. Only those with matching
    hashes are compared as strings.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [
            words[pos],
            *(words[pos + offset] for offset in range(1, _REPEAT_WINDOW)),
        ]

    def count_covered(positions: Column) -> Column:
        increments = zip_with(
            positions,
            tail(positions),
            lambda pos, next_pos: least(next_pos - pos, lit(_REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    last_words = tail(words, _REPEAT_WINDOW - 1)
    packed = transform(
        last_words,
        lambda _, pos: shiftleft(xxhash64(*get_ngram(pos)), _POSITION_BITS) + pos,
    )
    hash_matches = _filter_duplicate_keys(
        packed, lambda entry: shiftright(entry, _POSITION_BITS)
    )
    candidate_positions = transform(
        hash_matches, lambda entry: entry.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
    )
    candidate_ngrams = transform(
        candidate_positions,
        lambda pos: concat_ws(" ", *get_ngram(pos), pos.cast("string")),
    )
    duplicates = _filter_duplicate_keys(
        candidate_ngrams, lambda entry: substring_index(entry, " ", _REPEAT_WINDOW)
    )
    return let(
        sort_array(
            transform(
                duplicates, lambda entry: substring_index(entry, " ", -1).cast("int")
            )
        ),
        count_covered,
    )


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. The key must be a prefix of the entry."""

    def filter_sorted(sorted_entries: Column) -> Column:
        def keep_adjacent_duplicates(keys: Column) -> Column:
            return F.filter(
                sorted_entries,
                lambda _, i: keys[i].isin(get(keys, i - 1), get(keys, i + 1)),
            )

        return let(transform(sorted_entries, key), keep_adjacent_duplicates)

    return let(sort_array(entries), filter_sorted)


@dataclass(frozen=True)
class VoteModel:
    """Dawid-Skene parameters: the prior probability of a good document and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratio (good vs. bad) per vote, clipped to 0 for rules worse than chance."""
        return [
            {
                GOOD: max(0.0, math.log(sensitivity / (1 - specificity))),
                ABSTAIN: 0.0,
                BAD: min(0.0, math.log((1 - sensitivity) / specificity)),
            }
            for sensitivity, specificity in zip(
                self.accuracy_on_good, self.accuracy_on_bad
            )
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document with these votes is good."""
        terms = (
            when(votes[i] == GOOD, weights[GOOD])
            .when(votes[i] == BAD, weights[BAD])
            .otherwise(0.0)
            for i, weights in enumerate(self.evidence())
        )
        return 1 / (1 + exp(-sum(terms, lit(self.prior_log_odds()))))


def fit_vote_model(counts: Mapping[tuple[int, ...], int], n_rules: int) -> VoteModel:
    """Fit the model with EM, given the document count for each vote combination."""
    patterns = sorted(counts)
    posteriors = {votes: 0.5 ** (votes.count(BAD) ** 2) for votes in patterns}
    for _ in range(_MAX_STEPS):
        good_counts = {votes: counts[votes] * posteriors[votes] for votes in patterns}
        bad_counts = {votes: counts[votes] - good_counts[votes] for votes in patterns}
        good_share = (sum(good_counts.values()) + 1) / (sum(counts.values()) + 2)
        model = VoteModel(
            good_share,
            _estimate_accuracies(good_counts, GOOD, n_rules),
            _estimate_accuracies(bad_counts, BAD, n_rules),
        )
        prior, evidence, prev_posteriors = (
            model.prior_log_odds(),
            model.evidence(),
            posteriors,
        )
        posteriors = {
            votes: 1 / (1 + math.exp(-prior - sum(map(dict.get, evidence, votes))))
            for votes in patterns
        }
        if all(
            abs(posteriors[votes] - prev_posteriors[votes]) < _TOLERANCE
            for votes in patterns
        ):
            break
    return model


def _estimate_accuracies(
    expected_counts: Mapping[tuple[int, ...], float], label: int, n_rules: int
) -> list[float]:
    n_correct = [_PRIOR_RIGHT] * n_rules
    n_votes = [_PRIOR_RIGHT + _PRIOR_WRONG] * n_rules
    for votes, weight in expected_counts.items():
        for i, vote in enumerate(votes):
            n_correct[i] += weight * (vote == label)
            n_votes[i] += weight * (vote != ABSTAIN)
    return [correct / total for correct, total in zip(n_correct, n_votes)]


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, signals, ``base_failed``, ``kept``, ``quality`` and ``objections``.

    ``objections`` lists the rules that voted BAD. Regardless of the votes, a text fails the base check if it has fewer
    than 50 words or repeated trigrams cover more than half of them, so null and empty texts fail. The
    ``min_probability`` threshold is inclusive. Rows with null or duplicate ids each get a result and each count towards
    the fit. Other columns are ignored. Empty input produces empty output.
    """
    signals_df = checkpoint(
        docs.select(document_id(), text_signals(text_or_empty()).alias("signals"))
    )
    signals = col("signals")
    verdict = _verdict(
        signals, rules, _fit_from_signals(signals_df, signals, rules), min_probability
    )
    return signals_df.withColumn("verdict", verdict).select(
        "doc_id", "signals.*", "verdict.*"
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept. Signals are computed twice to avoid shuffling texts."""
    signals = text_signals(text_or_empty())
    model = _fit_from_signals(docs, signals, rules)
    return docs.filter(
        let(
            signals,
            lambda row_signals: _verdict(row_signals, rules, model, min_probability)[
                "kept"
            ],
        )
    )


def _rule_votes(signals: Column, rules: Sequence[QualityRule]) -> Column:
    return let(
        signals, lambda row_signals: array(*(rule.vote(row_signals) for rule in rules))
    )


def _fit_from_signals(
    df: DataFrame, signals: Column, rules: Sequence[QualityRule]
) -> VoteModel:
    counts = df.groupBy(_rule_votes(signals, rules)).count().collect()
    return fit_vote_model({tuple(votes): n for votes, n in counts}, len(rules))


def _verdict(
    signals: Column,
    rules: Sequence[QualityRule],
    model: VoteModel,
    min_probability: float,
) -> Column:
    n_words = signals["n_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * signals["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )

    def build_verdict(votes: Column) -> Column:
        quality = model.probability(votes)
        rule_names = array(*(lit(rule.name) for rule in rules))
        return struct(
            base_failed.alias("base_failed"),
            (~base_failed & (quality >= min_probability)).alias("kept"),
            quality.alias("quality"),
            array_join(F.filter(rule_names, lambda _, i: votes[i] == BAD), ",").alias(
                "objections"
            ),
        )

    return let(_rule_votes(signals, rules), build_verdict)
