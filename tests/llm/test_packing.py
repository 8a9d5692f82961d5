"""Tests that packing is lossless and contiguous, and uses about as few sequences as best-fit decreasing."""

import bisect
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lendmart.llm import packing, queries
from tests.llm.samples import (
    collect_row_counts,
    make_documents_from_texts,
    generate_text,
)


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(plan, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(plan, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    assert (
        len(sequence_lengths)
        <= 1.01 * count_best_fit_bins([piece.length for piece in plan], capacity) + 1
    )


def make_pieces_df(spark, lengths):
    return spark.createDataFrame(
        pa.table(
            {"number": range(len(lengths)), "length": pa.array(lengths, pa.int64())}
        )
    )


def test_splits_and_packs_every_document(spark, corpus, corpus_dir, encode):
    expected = Counter()
    for doc_id, text in corpus:
        ids = np.array([*encode(text), 0], "<u4")
        ends = sorted(range(len(ids), 0, -2048))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[doc_id, piece, start, end - start, zlib.crc32(ids[start:end])] += 1
    plan_df = queries.packing_plan(spark, corpus_dir)
    assert (
        collect_row_counts(plan_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert_well_packed(plan_df.collect(), 2048)


def test_uses_best_fit_and_prioritizes_longer_pieces(spark):
    plan_df = packing.pack_pieces(make_pieces_df(spark, [17, 14, 12, 6, 5, 3]), 20)
    assert collect_row_counts(plan_df, "length", "sequence_id", "offset") == Counter(
        [(17, 0, 0), (3, 0, 17), (14, 1, 0), (6, 1, 14), (12, 2, 0), (5, 2, 12)]
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    lengths = [1] * 3000 + [21] * 1500 + [rng.randint(1, 64) for _ in range(1500)]
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    plan_df = packing.pack_pieces(make_pieces_df(no_coalesce_session, lengths), 64)
    assert collect_row_counts(plan_df, "number", "length") == Counter(
        enumerate(lengths)
    )
    assert_well_packed(plan_df.collect(), 64)
    assert collect_row_counts(plan_df) == collect_row_counts(
        packing.pack_pieces(make_pieces_df(spark, lengths), 64)
    )


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        packing.pack_pieces(make_pieces_df(spark, [3, length]), 10)


def test_packed_sequences_preserve_token_ids(spark, encode):
    texts = [generate_text(n_words, n_words) for n_words in (40, 9, 8, 2)] + [None]
    pieces_by_doc = defaultdict(Counter)
    for sequence in packing.build_packed_sequences(
        make_documents_from_texts(spark, texts), capacity=32
    ).collect():
        for doc_id, ids in zip(
            sequence.doc_ids, np.split(sequence.ids, sequence.offsets[1:])
        ):
            pieces_by_doc[doc_id][tuple(ids)] += 1
    for doc_id, text in enumerate(texts):
        ids = [*encode(text), 0]
        assert pieces_by_doc[doc_id] == Counter(
            tuple(ids[max(end - 32, 0) : end]) for end in range(len(ids), 0, -32)
        )
