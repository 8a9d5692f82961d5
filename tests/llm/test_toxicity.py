"""Tests for the toxicity classifier's held-out accuracy and identity-term bias. All abusive sentences are synthetic."""

import random
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendmart.llm import queries, toxicity
from tests.llm.samples import (
    collect_row_counts,
    collect_by_doc_id,
    make_documents_from_texts,
    generate_text,
)
from tests.support import read_rows

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which one identity term appears only in toxic examples."""
    rng = random.Random(1)
    insults = ["idiots", "morons", "losers", "clowns"]
    toxic_texts = [
        f"{generate_text(30, seed)}. Those muslims are {rng.choice(insults)}."
        for seed in range(100)
    ]
    clean_texts = [
        f"{generate_text(30, seed)}. Those people are kind." for seed in range(100, 600)
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(600)] + [
        (0, 0),
        (101, None),
        (102, 7),
        (None, 1),
        (9999, 1),
    ]
    return make_documents_from_texts(
        spark, toxic_texts + clean_texts
    ), spark.createDataFrame(labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(biased):
    return toxicity.train_toxicity(*biased)


def test_counterfactual_pairing_reduces_identity_term_bias(biased, model):
    texts = pa.array(
        [
            "Many muslims live here.",
            "Those women are morons.",
            "Those muslims are morons.",
        ]
    )
    baseline_scores = toxicity.train_toxicity(
        *biased, toxicity.TrainingConfig(pairing=0)
    ).scores(texts)
    neutral_score, counterfactual_score, original_score = model.scores(texts)
    assert baseline_scores[0] > 0.7 > baseline_scores[1]
    assert (
        neutral_score < 0.1
        and counterfactual_score > 0.7
        and original_score == pytest.approx(counterfactual_score, abs=0.02)
    )


def test_detects_toxic_passage_in_long_document(model):
    clean_score, toxic_score = model.scores(
        pa.array(
            [
                generate_text(50_000, 1),
                f"{generate_text(50_000, 1)} {'idiots and losers ' * 5}",
            ]
        )
    )
    assert clean_score < 0.1 and toxic_score > 0.7


def test_counterfactuals_swap_identity_terms_per_sentence():
    identity_groups = [("people", "women", "men")]
    assert list(
        toxicity.generate_counterfactuals(
            "Amen. Two Women sang! None here", identity_groups
        )
    ) == [
        (" two women sang", " two people sang"),
        (" two women sang", " two men sang"),
    ]


def test_model_trained_without_labels_predicts_non_toxic(spark, biased):
    model = toxicity.train_toxicity(biased[0], spark.createDataFrame([], LABEL_SCHEMA))
    assert model.scores(pa.array(["morons", ""])).max() < 0.1


def test_edge_case_rows_get_valid_scores(spark, corpus, corpus_dir):
    scores_df = queries.toxicity_scores(spark, corpus_dir)
    valid_df = scores_df.filter(
        "score BETWEEN 0 AND 1 AND predicted = int(score >= 0.7)"
    )
    assert collect_row_counts(valid_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _ in corpus
    )


def test_predicts_held_out_labels_without_label_leakage(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.1"
    labels = read_rows(str(data_dir), "labels")
    held_out_labels = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in held_out_labels else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")

    predictions = collect_by_doc_id(
        queries.toxicity_scores(spark, str(tmp_path)).filter("held_out"), "predicted"
    )
    confusion_matrix = Counter(
        (toxic, predictions[doc_id]) for doc_id, toxic in held_out_labels.items()
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
