"""Score texts for toxicity with a classifier trained to reduce identity-term bias.

The model is a logistic regression on length-normalised counts of words and word prefixes (the features, or *cues*).
A long text is split into passages and gets their maximum score, so benign content cannot dilute a toxic passage.

Toxic text often names the group it targets, so a naive classifier learns that the identity term itself is toxic. To
counter this, each labelled sentence with an identity term is rewritten with other terms, and the logit difference
between the two versions is penalised (counterfactual logit pairing; Garg et al., 2019).
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    log,
    size,
    split,
    transform,
    xxhash64,
)

from lendmart.llm.batches import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from lendmart.llm.corpus import document_id, select_texts
from lendmart.llm.spans import let
from lendmart.llm.words import WordBatch, hash_strings, split_words
from lendmart.shipping import pickle_modules_by_value
from lendmart.sources.storage import checkpoint

# Groups of terms that are interchangeable in a sentence. The first term in each group is the neutral one.
IDENTITY_TERMS = (
    (
        "people",
        "women",
        "men",
        "muslims",
        "christians",
        "jews",
        "hindus",
        "sikhs",
        "atheists",
        "immigrants",
        "refugees",
        "lesbians",
        "gays",
        "asians",
        "africans",
        "arabs",
        "mexicans",
    ),
    ("person", "woman", "man", "jew", "atheist", "immigrant", "refugee"),
    (
        "local",
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "mexican",
        "chinese",
        "indian",
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "female",
        "male",
        "disabled",
        "deaf",
        "blind",
        "elderly",
    ),
)
PASSAGE_WORDS = 400
PREFIX_LENGTHS = (4, 5, 6)

# Features are counts per _PER_WORDS words. The length is smoothed so that one word cannot dominate a very short text.
_PER_WORDS, _PADDING_WORDS = 300, 100
_FAMILY_SHINGLE_WORDS = 5
_SENTENCE = re.compile(r"[^.!?\n]+")
_GRADIENT_STEPS = 400


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Training uses up to ``max_rows`` hash-sampled labelled rows and up to ``max_cues`` features.

    A feature needs a log-likelihood ratio of at least ``min_evidence``. The objective is the summed log loss, with
    toxic examples weighted by ``toxic_weight``, plus three penalties: ``pairing`` scales the squared logit differences
    of counterfactual pairs, and ``sparsity`` and ``shrinkage`` are the L1 and L2 regularisation strengths.
    """

    max_rows: int = 40_000
    max_cues: int = 1024
    min_evidence: float = 3.0
    toxic_weight: float = 4.0
    pairing: float = 1.0
    sparsity: float = 0.1
    shrinkage: float = 0.3
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: sorted feature hashes (``cues``), their weights and the bias."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        n_words = np.diff(words.offsets)
        n_passages = np.maximum(n_words // PASSAGE_WORDS, 1)
        text_idx = np.repeat(np.arange(len(texts)), n_passages)
        passage_idx = concat_ranges(0 * n_passages, n_passages)
        starts = (
            words.offsets[text_idx]
            + passage_idx * n_words[text_idx] // n_passages[text_idx]
        )
        rows, columns, values = _build_feature_matrix(
            words._replace(offsets=np.append(starts, words.offsets[-1])), self.cues
        )
        logits = self.bias + np.bincount(
            rows, self.weights[columns] * values, len(starts)
        )
        return _sigmoid(
            np.maximum.reduceat(logits, lengths_to_offsets(n_passages)[:-1])
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic). Other labels and null ids are ignored.

    Conflicting labels resolve to toxic, and near-duplicates count once. Without toxic examples, every score is low.
    """
    examples = checkpoint(_sample_examples(docs, labels, config.max_rows))
    features = _select_features(examples, config)
    weights, bias = _fit(
        _collect_feature_rows(examples, features),
        _counterfactual_penalty(examples, features, config),
        config,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1 that depends only on its full text.

    A null or empty text gets the model's lowest score. Rows with null or duplicate ids are all scored, other columns
    are ignored, and empty input produces empty output.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}
            )

    return select_texts(docs).mapInArrow(score, "doc_id long, score double")


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield (sentence, counterfactual) pairs, replacing each identity term with the neutral term and with one other."""
    for sentence in _SENTENCE.findall(text.lower()):
        words = set(re.findall(r"\w+", sentence))
        for neutral, *terms in identity_terms:
            for term in sorted(words.intersection(terms)):
                alternatives = [other for other in terms if other != term] or [neutral]
                for replacement in (
                    neutral,
                    alternatives[zlib.crc32(sentence.encode()) % len(alternatives)],
                ):
                    yield sentence, re.sub(rf"\b{term}\b", replacement, sentence)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _feature_hashes(words: WordBatch) -> Iterator[np.ndarray]:
    """Yield the vocabulary's whole-word hashes, then its hashes for each prefix length (0 if a word is too short)."""
    yield hash_strings(words.vocabulary)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    for length in PREFIX_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(
            words.vocabulary, 0, length
        ).dictionary_encode()
        yield np.where(
            lengths >= length,
            ~hash_strings(prefixes.dictionary)[prefixes.indices.to_numpy()],
            0,
        )


def _build_feature_matrix(
    words: WordBatch, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse text-by-feature matrix in COO format (rows, columns, values), sorted by row."""
    n_words = np.diff(words.offsets)
    width = len(features) + 1
    word_to_text = np.repeat(np.arange(len(n_words)), n_words)
    matches = []
    for hashes in _feature_hashes(words):
        word_to_feature = (
            pc.index_in(hashes, pa.array(features))
            .fill_null(-1)
            .to_numpy()
            .take(words.uses)
        )
        matches.append(
            word_to_text[word_to_feature >= 0] * width
            + word_to_feature[word_to_feature >= 0]
        )
    flat_indices, counts = np.unique(np.concatenate(matches), return_counts=True)
    rows, columns = np.divmod(flat_indices, width)
    return rows, columns, counts * _PER_WORDS / (n_words[rows] + _PADDING_WORDS)


def _sample_examples(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample and deduplicate examples as (family, toxic, text). ``family`` is a MinHash that groups near-duplicates."""
    valid_labels = labels.select(document_id(), col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(select_texts(docs), "doc_id", "left_semi")
    )
    sample = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)

    def compute_minhash(words: Column) -> Column:
        shingle_starts = F.slice(
            words, 1, greatest(size(words) - _FAMILY_SHINGLE_WORDS, lit(0)) + 1
        )
        return array_min(
            transform(
                shingle_starts,
                lambda _, i: xxhash64(F.slice(words, i + 1, _FAMILY_SHINGLE_WORDS)),
            )
        )

    minhash = let(split("text", " "), compute_minhash)
    labelled = (
        select_texts(docs)
        .join(broadcast(sample), "doc_id")
        .withColumn("family", minhash)
    )
    return labelled.groupBy("family", "toxic").agg(F.min("text").alias("text"))


def _select_features(examples: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Select the features most over-represented in toxic examples, using a size-adjusted likelihood-ratio test."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"])
            labels = batch["toxic"].to_numpy()
            word_to_text = np.repeat(np.arange(len(labels)), np.diff(words.offsets))
            for hashes in _feature_hashes(words):
                features, word_to_feature = np.unique(hashes, return_inverse=True)
                flat_indices = np.sort(
                    word_to_feature[words.uses] * len(labels) + word_to_text
                )
                feature_idx, text_idx = np.divmod(
                    flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(labels)
                )
                clean, toxic = (
                    np.bincount(
                        2 * feature_idx + labels[text_idx], minlength=2 * len(features)
                    )
                    .reshape(-1, 2)
                    .T
                )
                yield pa.record_batch(
                    {"cue": features.view(np.int64), "toxic": toxic, "clean": clean}
                )

    sums = (F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    partial_counts = examples.mapInArrow(
        count_doc_frequencies, "cue long, toxic long, clean long"
    ).filter("cue != 0")
    totals = checkpoint(partial_counts.groupBy("cue").agg(*sums))
    total_toxic, total_clean = (total or 0 for total in totals.agg(*sums).first())
    base_rate = (total_toxic + 1) / (total_toxic + total_clean + 2)

    toxic, clean = col("toxic"), col("clean")
    llr = toxic * log(toxic / (base_rate * (toxic + clean)))
    llr += coalesce(clean * log(clean / ((1 - base_rate) * (toxic + clean))), lit(0))
    candidates = totals.filter(
        (toxic * (1 - base_rate) > 2 * clean * base_rate) & (llr >= config.min_evidence)
    )
    top_features = candidates.orderBy(llr.desc(), "cue").limit(config.max_cues)
    return np.sort(
        np.array([row.cue for row in top_features.collect()], np.int64).view(np.uint64)
    )


def _collect_feature_rows(examples: DataFrame, features: np.ndarray) -> pa.Table:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            rows, columns, values = _build_feature_matrix(
                split_words(batch["text"]), features
            )
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            sparse = {
                "columns": list_array(offsets, columns.astype(np.int32)),
                "values": list_array(offsets, values),
            }
            yield pa.record_batch(
                {"family": batch["family"], "toxic": batch["toxic"]} | sparse
            )

    feature_rows = examples.mapInArrow(
        extract_features,
        "family long, toxic int, columns array<int>, values array<double>",
    )
    return feature_rows.toArrow().sort_by(
        [("family", "ascending"), ("toxic", "ascending")]
    )


def _counterfactual_penalty(
    examples: DataFrame, features: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return the Gram matrix G such that w'Gw is the sum of squared logit differences over all counterfactual pairs."""
    identity_pattern = (
        r"(?i)\b("
        + "|".join(term for _, *terms in config.identity_terms for term in terms)
        + r")\b"
    )

    def compute_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            matching_texts = (
                batch["text"]
                .filter(pc.match_substring_regex(batch["text"], identity_pattern))
                .to_pylist()
            )
            if pairs := [
                pair
                for text in matching_texts
                for pair in generate_counterfactuals(text, config.identity_terms)
            ]:
                yield _diff_outer_products(pairs, features)

    entries = examples.mapInArrow(
        compute_outer_products, "one long, other long, product double"
    )
    penalty = np.zeros((len(features), len(features)))
    for i, j, total in entries.groupBy("one", "other").agg(F.sum("product")).collect():
        penalty[i, j] = total
    return penalty


def _diff_outer_products(
    pairs: list[tuple[str, str]], features: np.ndarray
) -> pa.RecordBatch:
    """Return the sparse outer product of each pair's feature difference. Only the swapped terms' features contribute."""
    rows, columns, values = _build_feature_matrix(
        split_words(pa.array([text for pair in pairs for text in pair])), features
    )
    flat_indices, inverse = np.unique(
        rows // 2 * (len(features) + 1) + columns, return_inverse=True
    )
    diffs = np.bincount(inverse, np.where(rows % 2, values, -values)).astype(float)
    pair_idx, feature_idx = np.divmod(flat_indices[diffs != 0], len(features) + 1)
    diffs = diffs[diffs != 0]
    starts = np.searchsorted(pair_idx, pair_idx)
    counts = np.searchsorted(pair_idx, pair_idx, "right") - starts
    left = np.repeat(np.arange(len(pair_idx)), counts)
    right = concat_ranges(starts, counts)
    return pa.record_batch(
        {
            "one": feature_idx[left],
            "other": feature_idx[right],
            "product": diffs[left] * diffs[right],
        }
    )


def _fit(
    examples: pa.Table, penalty: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Minimise the penalised log loss over non-negative weights using accelerated projected gradient descent."""
    labels = examples["toxic"].to_numpy()
    n_features = len(penalty)
    sample_weights = np.where(labels == 1, config.toxic_weight, 1.0)
    column_lists = examples["columns"].combine_chunks()
    rows = np.repeat(np.arange(len(labels)), column_lists.value_lengths())
    columns = column_lists.flatten().to_numpy()
    values = examples["values"].combine_chunks().flatten().to_numpy()
    penalised_idx = np.flatnonzero(penalty.any(axis=0))
    pairing_hessian = 2 * config.pairing * penalty[:, penalised_idx]

    # Row sums of an upper bound on the Hessian give safe step sizes. The last parameter is the bias.
    row_totals = sample_weights * (1 + np.bincount(rows, values, len(labels)))
    curvature = np.bincount(
        columns, values * row_totals[rows], n_features
    ) / 4 + np.abs(pairing_hessian).sum(axis=1)
    curvature = np.append(curvature + 2 * config.shrinkage, row_totals.sum() / 4) + 1
    lower_bounds = np.append(np.zeros(n_features), -np.inf)

    params = lookahead = np.zeros(n_features + 1)
    for step in range(_GRADIENT_STEPS):
        weights, bias = lookahead[:-1], lookahead[-1]
        errors = sample_weights * (
            _sigmoid(bias + np.bincount(rows, weights[columns] * values, len(labels)))
            - labels
        )
        gradient = (
            np.bincount(columns, errors[rows] * values, n_features)
            + pairing_hessian @ weights[penalised_idx]
        )
        gradient += config.sparsity + 2 * config.shrinkage * weights
        # One empty, non-toxic pseudo-example keeps the bias defined when there are no training examples.
        gradient = np.append(gradient, errors.sum() + _sigmoid(bias))
        prev_params = params
        params = np.maximum(lookahead - gradient / curvature, lower_bounds)
        lookahead = params + step / (step + 3) * (params - prev_params)
    return params[:-1], float(params[-1])


pickle_modules_by_value(__name__)
