"""Tests that SimHash fingerprints and near-duplicate clusters match a brute-force, all-pairs reference."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from lendmart.llm import queries, simhash
from tests.llm.samples import collect_row_counts, make_documents_df, generate_text


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def rows(corpus):
    """Extend the corpus with a chain of near-duplicates whose endpoints are connected only transitively."""
    words = generate_text(1500, 9).split()
    chain = [(2000 - i, " ".join(words[3 * i : 1200 + 3 * i])) for i in range(60)]
    return [*corpus, *chain, (None, chain[0][1]), (3000, "a " * 70_000)]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints))
    )
    docs_with_ids = [
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
        if doc_id is not None
    ]
    member_ids = [
        [doc_id for doc_id, other in docs_with_ids if other in components[fingerprint]]
        for fingerprint in fingerprints
    ]
    return [
        (doc_id, f"{fingerprint:016x}", min(ids, default=None))
        for (doc_id, _), fingerprint, ids in zip(rows, fingerprints, member_ids)
    ]


def test_clusters_match_brute_force(spark, rows, expected, tmp_path):
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_row_counts(queries.near_duplicates(spark, str(tmp_path))) == Counter(
        expected
    )


def test_deduplication_keeps_one_row_per_cluster(spark, rows, expected):
    canonical_rows = {
        row
        for row, (doc_id, _, component) in zip(rows, expected)
        if doc_id == component
    }
    assert collect_row_counts(
        simhash.drop_near_duplicates(make_documents_df(spark, rows))
    ) == collect_row_counts(make_documents_df(spark, canonical_rows))


def test_texts_are_shuffled_only_once(spark, capsys):
    simhash.drop_near_duplicates(
        make_documents_df(spark, [(1, "a"), (2, "b")]).checkpoint()
    ).explain("formatted")
    assert (
        len(
            re.findall(r"\) Exchange\nInput .*\b(?:text|row)#", capsys.readouterr().out)
        )
        == 1
    )


@pytest.mark.parametrize(
    ("max_distance", "tile_size"), [(4, 512), (4, 16), (2, 16), (0, 16)]
)
def test_skewed_bucket_preserves_connected_components(spark, max_distance, tile_size):
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    clustered = {
        centre ^ sum(1 << bit for bit in rng.sample(range(30, 64), rng.randint(3, 8)))
        for _ in range(500)
    }
    fingerprints = (
        clustered
        | {rng.getrandbits(64) for _ in range(300)}
        | {0, 15, 31, 2**64 - 1, 2**63 - 1}
    )
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": np.uint64(list(fingerprints)).view(np.int64)})
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in simhash.link_fingerprints(
            fingerprints_df, max_distance, tile_size
        ).collect()
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )


@pytest.mark.parametrize("count", [10, 10**8, 10**10, 10**13])
def test_near_duplicates_share_a_bucket_at_every_corpus_size(count):
    rng = random.Random(count)
    masks = simhash._build_bucket_masks(count, 4, simhash.TILE_SIZE)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)
