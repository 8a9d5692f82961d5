"""Tests that benchmark leaks are detected regardless of position or formatting, and clean documents are retained."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from lendmart.llm import decontamination, queries
from lendmart.llm.decontamination import LeakSearchConfig
from lendmart.llm.words import split_words
from tests.llm.samples import (
    collect_row_counts,
    collect_by_doc_id,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
)
from tests.support import read_rows


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_split_words_ignores_case_and_punctuation():
    words = split_words(pa.array(["“Élan”—it's 2\xa0GO", "", "漢字x", "y"]))
    assert words.vocabulary.take(words.uses).to_pylist() == [
        "élan",
        "it",
        "s",
        "2",
        "go",
        "漢",
        "字",
        "x",
        "y",
    ]
    assert words.offsets.tolist() == [0, 5, 5, 8, 9]


@pytest.mark.parametrize("size", [5, 63])
def test_sliding_fingerprints_match_per_window_simhash(size):
    words = generate_text(17_000, 1).replace(".", "").split() + ["again"] * 100
    chunks = decontamination.window_fingerprints(
        split_words(pa.array([" ".join(words)])), [size]
    )
    fingerprints = np.concatenate([chunk for _, _, chunk in chunks])
    assert len(fingerprints) == len(words) - size + 1
    for start in (0, 1, 16_383, 16_384, len(words) - size):
        window = [word.encode() for word in words[start : start + size]]
        weighted_hashes = [
            (xxhash.xxh64_intdigest(word), 1 + (len(word) > 3)) for word in window
        ]
        set_bits = [
            bit
            for bit in range(64)
            if sum(
                weight * (2 * (value >> bit & 1) - 1)
                for value, weight in weighted_hashes
            )
            > 0
        ]
        assert fingerprints[start] == sum(1 << bit for bit in set_bits)


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 300, np.uint64)
    probes = rng.choice(indexed, 4000) ^ np.packbits(
        rng.random((4000, 64)) < radius / 64
    ).view(np.uint64)
    index = decontamination.HammingIndex(indexed, radius)
    actual_pairs = {pair for hits in index.within_radius(probes) for pair in zip(*hits)}
    assert actual_pairs == set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius))
    )


def test_contamination_flags_match_brute_force(spark, corpus, corpus_dir, tiny_dir):
    benchmark_shingles = [
        shingles(row["text"]) for row in read_rows(tiny_dir, "benchmark")
    ]
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in corpus]
    expected = Counter(
        (doc_id, any(len(item & doc) >= 0.8 * len(item) for item in benchmark_shingles))
        for doc_id, doc in doc_shingles
    )
    assert (
        collect_row_counts(
            queries.contamination(spark, corpus_dir), "doc_id", "contaminated"
        )
        == expected
    )


@pytest.mark.parametrize("shard_words", [LeakSearchConfig.shard_words, 60])
def test_detects_exact_and_near_duplicate_leaks(spark, shard_words):
    short = generate_text(5, 1)
    medium = generate_text(54, 2)
    long = generate_text(400, 3)
    words = medium.split()
    texts = [
        short,
        f"{generate_text(20_000, 4)} {medium.upper().replace(' ', '!! ')}",
        " ".join([generate_text(9, 5), *words[:20], "changed", *words[21:]]),
        " ".join([generate_text(9, 6), *words[10:], generate_text(9, 7)]),
        f"{long} {short} {long}",
        " ".join(words[:30]),
        " ".join(words[30:]),
        " ".join(reversed(words)),
    ]
    benchmark_df = items(
        spark, [short, medium, long, medium.title(), None, "", "ba ce"]
    )
    leaks_df = decontamination.find_leaks(
        make_documents_from_texts(spark, texts),
        benchmark_df,
        LeakSearchConfig(shard_words=shard_words),
    )
    assert sorted(leaks_df.collect()) == [
        (0, 0, 1.0, 0),
        (1, 1, 1.0, 20_000),
        (2, 1, 0.9, 9),
        (3, 1, 0.8, 9),
        (4, 0, 1.0, 400),
        (4, 2, 1.0, 0),
    ]


def test_high_recall_on_edited_copies_meeting_overlap_threshold(spark):
    rng = random.Random(8)
    originals = [generate_text(20 + seed % 60, seed) for seed in range(300)]
    edited = []
    for original in originals:
        words = original.split()
        position = rng.randrange(20)
        words[position : position + rng.randint(0, 2)] = ["other"] * rng.randint(0, 2)
        edited.append(
            " ".join(
                [
                    generate_text(30, 1000 + position),
                    *words,
                    generate_text(30, 2000 + position),
                ]
            )
        )
    pairs = enumerate(zip(map(shingles, originals), map(shingles, edited)))
    expected_ids = {
        doc_id for doc_id, (item, doc) in pairs if len(item & doc) / len(item) >= 0.8
    }
    leaks_df = decontamination.find_leaks(
        make_documents_from_texts(spark, edited), items(spark, originals)
    )
    detected_ids = {leak.doc_id for leak in leaks_df.collect()}
    assert (
        detected_ids <= expected_ids
        and len(detected_ids) >= 0.95 * len(expected_ids) > 200
    )


def test_ignores_boilerplate_shared_by_all_benchmark_items(spark):
    preamble = generate_text(60, 1)
    benchmark_df = items(
        spark, [f"{preamble} {generate_text(10, seed)}" for seed in range(10, 30)]
    )
    docs_df = make_documents_from_texts(
        spark,
        [f"{preamble} {generate_text(10, 5)}", f"{preamble} {generate_text(10, 15)}"],
    )
    assert collect_by_doc_id(
        decontamination.flag_contaminated(docs_df, benchmark_df), "item_id"
    ) == {0: None, 1: 5}


def test_only_contaminated_rows_are_dropped(spark):
    clean_rows = [
        (1, generate_text(40, 2)),
        (2, None),
        (2, None),
        (None, generate_text(40, 3)),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *clean_rows,
            (1, generate_text(40, 1)),
            (None, generate_text(40, 1)),
            (None, generate_text(40, 1)),
        ],
    )
    assert collect_row_counts(
        decontamination.drop_contaminated(docs_df, items(spark, [generate_text(40, 1)]))
    ) == collect_row_counts(make_documents_df(spark, clean_rows))
    assert collect_row_counts(
        decontamination.drop_contaminated(docs_df, items(spark, []))
    ) == collect_row_counts(docs_df)
