"""Tests that quality signals match a reference implementation and that the vote model learns rule accuracies."""

import itertools
import math
import random
import re
from collections import Counter

import pytest

from lendmart.llm import quality, queries
from tests.llm.samples import (
    collect_row_counts,
    collect_by_doc_id,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
)
from tests.support import read_rows

BASE_SIGNAL_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_signals(doc_id, text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    text = text or ""
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_signals_match_reference(spark, corpus):
    rng = random.Random(3)
    random_rows = [
        (1000 + i, "".join(rng.choices("ab1\x01#   \n\t", k=i))) for i in range(400)
    ]
    scored_df = quality.score_quality(make_documents_df(spark, corpus + random_rows))
    assert collect_row_counts(scored_df, *BASE_SIGNAL_COLUMNS) == Counter(
        reference_signals(*row) for row in corpus + random_rows
    )
    assert scored_df.filter(
        "kept AND base_failed OR kept IS NULL OR NOT quality BETWEEN 0 AND 1"
    ).isEmpty()


def test_vote_model_recovers_accuracies_without_labels():
    accuracy_on_good = [0.99, 0.7, 0.95, 0.9]
    accuracy_on_bad = [0.8, 0.9, 0.6, 0.75]
    counts = {}
    for votes in itertools.product(
        [quality.GOOD, quality.ABSTAIN, quality.BAD], repeat=4
    ):
        good_likelihood = math.prod(
            (1, accuracy, 1 - accuracy)[vote]
            for vote, accuracy in zip(votes, accuracy_on_good)
        )
        bad_likelihood = math.prod(
            (1, 1 - accuracy, accuracy)[vote]
            for vote, accuracy in zip(votes, accuracy_on_bad)
        )
        counts[votes] = round(1e6 * (0.8 * good_likelihood + 0.2 * bad_likelihood))
    model = quality.fit_vote_model(counts, 4)
    fitted_params = [model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad]
    assert fitted_params == pytest.approx(
        [0.8, *accuracy_on_good, *accuracy_on_bad], abs=0.005
    )


def test_noisy_rule_alone_does_not_drop_documents(spark):
    clean = [generate_text(150, seed) for seed in range(60)]
    with_repeated_lines = [
        generate_text(150, seed) + "\nla." * 3 for seed in range(60, 90)
    ]
    low_quality = [
        generate_text(150, seed).replace(" ", "### ") for seed in range(90, 110)
    ]
    docs_df = make_documents_from_texts(
        spark, clean + with_repeated_lines + low_quality
    )
    scored_df = quality.score_quality(docs_df)
    assert collect_by_doc_id(scored_df, "kept") == {
        doc_id: doc_id < 90 for doc_id in range(110)
    }
    assert collect_by_doc_id(scored_df, "objections")[60] == "repeated_lines"
    assert collect_row_counts(quality.drop_low_quality(docs_df)) == collect_row_counts(
        docs_df.filter("doc_id < 90")
    )


def test_clean_corpus_retains_all_documents(spark):
    assert (
        quality.drop_low_quality(
            make_documents_from_texts(
                spark, [generate_text(60 + seed, seed) for seed in range(40)]
            )
        ).count()
        == 40
    )


def test_predictions_match_held_out_labels(spark, small_dir):
    predictions = collect_by_doc_id(
        queries.quality_verdicts(spark, small_dir).filter("NOT base_failed"), "kept"
    )
    matches = [
        predictions[row["doc_id"]] == row["quality"]
        for row in read_rows(small_dir, "labels")
        if row["doc_id"] in predictions
    ]
    assert sum(matches) >= 0.98 * len(matches)
