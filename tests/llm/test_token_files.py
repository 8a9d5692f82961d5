"""Round-trip and corruption detection tests for the rANS entropy coder and the token store."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from lendmart.llm import queries, rans, token_files
from tests.llm.samples import collect_by_doc_id, make_documents_df, generate_text


def build_coder_and_encode(ids):
    coder = rans.RansCoder(rans.quantize(np.bincount(ids)))
    return coder, coder.encode(ids)


def generate_skewed_ids(count):
    return np.random.default_rng(count).zipf(1.3, count) % 70_000


@pytest.mark.parametrize(
    "count", [1, 2, 255, 256, 257, 5000, rans.MAX_LANES * rans.STEPS, 1_200_001]
)
def test_blocks_round_trip_with_full_and_partial_decoding(count):
    ids = generate_skewed_ids(count)
    coder, block = build_coder_and_encode(ids)
    assert np.array_equal(coder.decode(block), ids)
    assert np.array_equal(
        coder.decode(block, count // 2, count - count // 9),
        ids[count // 2 : count - count // 9],
    )


def test_single_symbol_block_has_no_payload_words():
    coder, block = build_coder_and_encode(np.full(200, 7))
    assert coder.decode(block).tolist() == [7] * 200 and len(block) == 36


def test_large_block_compresses_close_to_entropy_bound():
    ids = generate_skewed_ids(1_000_000)
    counts = np.unique(ids, return_counts=True)[1]
    assert (
        8 * len(build_coder_and_encode(ids)[1])
        < 1.06 * -(counts * np.log2(counts / len(ids))).sum()
    )


def test_corruption_is_detected_and_isolated_to_affected_range():
    ids = generate_skewed_ids(1_200_000)
    coder, block = build_coder_and_encode(ids)
    corrupted = bytearray(block)
    corrupted[len(block) // 4] ^= 1
    assert np.array_equal(coder.decode(bytes(corrupted), 600_000), ids[600_000:])
    for decoder, payload in [
        (coder, bytes(corrupted)),
        (coder, block[:-40]),
        (coder, b""),
        (build_coder_and_encode(ids[:9])[0], block),
    ]:
        with pytest.raises(rans.CorruptBlockError):
            decoder.decode(payload)


def test_store_contains_all_documents_in_order(spark, corpus, corpus_dir, encode):
    stored_rows = sorted(
        queries.token_store(spark, corpus_dir).collect(), key=lambda row: row.start
    )
    encoded_docs = [
        (doc_id, np.array([*encode(text), 2], "<u4")) for doc_id, text in corpus
    ]
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in stored_rows
    ) == Counter(
        (doc_id, len(token_ids), zlib.crc32(token_ids))
        for doc_id, token_ids in encoded_docs
    )
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in encoded_docs if doc_id is not None),
    ]


def test_reads_doc_id_ranges_across_shards_and_blocks(spark, encode, tmp_path):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = {
        doc_id * 37 % 101: generate_text(doc_id * 3, doc_id) for doc_id in range(101)
    } | {None: "no id"}
    token_files.write_token_store(
        make_documents_df(no_coalesce_session, texts.items()),
        str(tmp_path),
        70_000,
        block_tokens=1500,
    )

    shards = [
        pq.ParquetFile(file).read()
        for file in sorted(Path(tmp_path).glob("blocks/*/*.parquet"))
    ]
    assert sum(map(len, shards)) > len(shards) > 1
    stored_doc_ids = [
        doc_id
        for shard in shards
        for block in shard["doc_ids"].to_pylist()
        for doc_id in block
    ]
    assert stored_doc_ids == [None, *range(101)]
    for low, high in [(0, 100), (-5, 0), (40, 47), (200, 300)]:
        range_df = token_files.read_token_store(
            spark, str(tmp_path), between=(low, high)
        )
        assert collect_by_doc_id(range_df, "ids") == {
            doc_id: [*encode(texts[doc_id]), 70_000]
            for doc_id in range(101)
            if low <= doc_id <= high
        }
