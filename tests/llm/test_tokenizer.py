"""Tests that segmented encoding matches the reference tokenizer and that token counts stay correct after edits."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendmart.llm import pii, queries, tokenizer
from lendmart.llm.corpus import text_or_empty
from lendmart.llm.spans import replace_findings
from lendmart.llm.token_counts import apply_edits, count_tokens
from tests.llm.samples import (
    collect_row_counts,
    collect_by_doc_id,
    make_documents_from_texts,
    generate_text,
)

FRAGMENTS = [*"ab Z1.,!'\n\t\r\x1c\x85\xa0 \u3000éяß漢\U0001f600|"]
FRAGMENTS += ["  ", "'s", "'re", "\u0301", "<|endoftext|>", " the"]
EDIT_SCHEMA = "doc_id long, start long, end long, replacement string"


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return tokenizer.Encoder(tokenizer_file.read_text(encoding="utf-8"))


def encode_per_document(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string())).ended_by(0)
    return [ids[start : end - 1].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_segmented_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert encode_per_document(encoder, texts) == list(map(encode, texts))


def test_full_cache_does_not_change_token_ids(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokenizer, "MEMORY_BYTES", 1000)
    for seed in range(3):
        assert encode_per_document(encoder, [generate_text(500, seed)]) == [
            encode(generate_text(500, seed))
        ]


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        tokenizer.broadcast_tokenizer(
            spark, str(tokenizer_file.with_name("word_bpe_49k.json"))
        )


def test_counts_before_and_after_redaction(spark, corpus_dir, encode):
    redacted_col = replace_findings(text_or_empty(), pii.seed_findings(text_or_empty()))
    rows = (
        queries.read_documents(spark, corpus_dir)
        .select("doc_id", "text", redacted_col)
        .collect()
    )
    expected = [
        (doc_id, len(encode(before)), len(encode(after)))
        for doc_id, before, after in rows
    ]
    actual = collect_row_counts(
        queries.token_counts(spark, corpus_dir),
        "doc_id",
        "n_tokens",
        "n_tokens_redacted",
    )
    assert sorted(actual.elements(), key=str) == sorted(expected, key=str)


def test_persisted_segment_trees_stay_consistent_across_edits(spark, encode, tmp_path):
    rng = random.Random(5)

    def generate_random_text(max_fragments):
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = [generate_random_text(rng.choice([0, 5, 60, 900])) for _ in range(300)]
    counts_df = count_tokens(make_documents_from_texts(spark, texts))
    for generation in range(5):
        edits = []
        for doc_id, text in enumerate(texts):
            edit_starts = sorted(
                rng.sample(
                    range(len(text) + 1), min(len(text) + 1, rng.choice([0, 1, 2, 12]))
                )
            )
            for start, limit in reversed(
                list(zip(edit_starts, [*edit_starts[1:], len(text)]))
            ):
                end = min(limit, start + rng.choice([0, 1, 3, 500]))
                replacement = generate_random_text(rng.choice([1, 2, 3, 900]))
                edits.append((doc_id, start, end, replacement))
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        apply_edits(counts_df, spark.createDataFrame(edits, EDIT_SCHEMA)).write.parquet(
            f"{tmp_path}/{generation}"
        )
        counts_df = spark.read.parquet(f"{tmp_path}/{generation}")
        assert collect_by_doc_id(counts_df, "text") == dict(enumerate(texts))
        assert collect_by_doc_id(counts_df, "n_tokens") == {
            doc_id: len(encode(text)) for doc_id, text in enumerate(texts)
        }
    for tree in collect_by_doc_id(counts_df, "tree").values():
        nodes = np.frombuffer(tree, "<i4").reshape(-1, 2)
        assert (nodes[1 : len(nodes) // 2] == nodes[2::2] + nodes[3::2]).all()


def test_edit_reencodes_only_nearby_text(spark):
    counts_df = count_tokens(
        make_documents_from_texts(
            spark, [generate_text(20_000, 1), generate_text(50, 2)]
        )
    )
    edited_df = apply_edits(
        counts_df, spark.createDataFrame([(0, 60_000, 60_003, "new")], EDIT_SCHEMA)
    )
    reencoded_chars = collect_by_doc_id(edited_df, "reencoded_chars")
    assert 0 < reencoded_chars[0] < 300 and reencoded_chars[1] == 0


def test_handles_duplicate_overlapping_and_invalid_edits(spark):
    edits = [
        (0, 2, 5, "X"),
        (0, 2, 5, "X"),
        (0, 4, 7, "Y"),
        (0, None, 1, "no"),
        (0, 9, 99, None),
        (1, -5, 3, "new"),
        (2, 2, 1, "+"),
        (7, 0, 1, "no"),
        (None, 0, 1, "no"),
    ]
    counts_df = count_tokens(
        make_documents_from_texts(spark, ["0123456789", None, "abc"])
    )
    edited_df = apply_edits(counts_df, spark.createDataFrame(edits, EDIT_SCHEMA))
    assert collect_by_doc_id(edited_df, "text") == {0: "01XY78", 1: "new", 2: "ab+c"}
