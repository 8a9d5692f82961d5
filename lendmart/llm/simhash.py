"""Group near-duplicate documents by SimHash fingerprints (Charikar, 2002), using pivot-based similarity search.

A pivot table stores each fingerprint's Hamming distances to a fixed set of reference fingerprints. By the triangle
inequality, the maximum difference between two rows is a lower bound on the distance between their fingerprints, so
the table alone prunes nearly all pairs. The remaining candidates are verified.

Pivots prune well but cannot partition the data, because 64-bit distances concentrate around 32. Fingerprints are
therefore first assigned to buckets (the ``cell`` column) such that any close pair shares a bucket, and each task
searches the pivot table of its buckets. Identical fingerprints are searched once, skewed buckets are split into tiles
across several tasks, and no task materializes all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lendmart.llm.batches import slice_batch, slice_text_batches
from lendmart.llm.corpus import to_keyed_rows, row_key, text_or_empty
from lendmart.operators.components import find_connected_components
from lendmart.operators.skew import (
    SALT_COLUMN,
    join_summaries,
    summarize_groups,
    with_group_aggregates,
    with_salt,
)
from lendmart.shipping import pickle_modules_by_value
from lendmart.sources.storage import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 512
HASH_SEED = 42
PIVOTS = np.array([xxh64_intdigest(b"pivot", seed) for seed in range(16)], np.uint64)

_BITS = 64
_HASHES_PER_BATCH = (1 << 16) - 1


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the unsigned fingerprint of UTF-8 text as the bitwise strict majority of its shingle hashes.

    Only A to Z are lowercased. Text shorter than ``shingle_words`` is one shingle, and text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` (its group's minimum id).

    Groups are connected components of fingerprints that differ in at most ``max_distance`` bits. Null, empty and blank
    texts share the fingerprint 0. ``component_id`` is null only if all ids in the group are null. Duplicate rows are
    preserved, other columns are ignored, and empty input gives an empty result.
    """
    grouped_df = _with_representatives(docs, shingle_words, max_distance)
    return grouped_df.select(
        "row_key.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the minimum id in each group. Ties on both id and text are broken arbitrarily."""
    representative_keys_df = (
        _with_representatives(docs, shingle_words, max_distance)
        .filter("row_key = keeper")
        .select("row_key")
    )
    representatives_df = to_keyed_rows(docs).join(
        representative_keys_df.hint("merge"), "row_key", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return (
        representatives_df.withColumn("copy", row_number)
        .filter("copy = 1")
        .select("row.*")
    )


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return (node, parent) edges between distinct fingerprints that form the same components as all close pairs."""
    masks = _build_bucket_masks(fingerprints_df.count(), max_distance, tile_size)
    buckets = array(
        *(
            xxhash64(lit(i), col("fingerprint").bitwiseAND(mask))
            for i, mask in enumerate(masks)
        )
    )
    bucketed_df = fingerprints_df.select("fingerprint", explode(buckets).alias("cell"))
    sized_df = with_group_aggregates(
        bucketed_df,
        ["cell"],
        "fingerprint",
        ceil(count("*") / tile_size).alias("n_tiles"),
    )
    # Each task gets a whole bucket, or a pair of tiles from a skewed bucket.
    tile_pairs_df = (
        sized_df.withColumn("tile", pmod(xxhash64("fingerprint", "cell"), "n_tiles"))
        .withColumn("other", explode(sequence(lit(0), col("n_tiles") - 1)))
        .filter("tile != other OR n_tiles = 1")
    )
    groups = tile_pairs_df.groupBy(
        "cell", least("tile", "other"), greatest("tile", "other")
    )
    members_df = (
        groups.agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
        .select("members")
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in slice_batch(
                batch, len(PIVOTS) * batch["members"].value_lengths().to_numpy()
            ):
                yield _spanning_links(sub_batch["members"], max_distance)

    return members_df.mapInArrow(find_edges, "node long, parent long")


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            hashes = [
                simhash(text, shingle_words)
                for text in batch["text"].cast(pa.large_binary()).to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(np.uint64(hashes).view(np.int64))
            )

    keyed_df = docs.select(row_key(), text_or_empty().alias("text")).select(
        "row_key.*", "text"
    )
    hashed_df = keyed_df.mapInArrow(
        hash_partition, "doc_id long, digest long, fingerprint long"
    )
    return hashed_df.select(struct("doc_id", "digest").alias("row_key"), "fingerprint")


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``row_key``, ``fingerprint`` and the key of its group's representative (``keeper``)."""
    salted_df = with_salt(checkpoint(_fingerprints(docs, shingle_words)), "row_key")
    sort_key = struct(isnull("row_key.doc_id").alias("has_no_id"), "row_key")
    distinct_df = checkpoint(
        summarize_groups(salted_df, ["fingerprint"], F.min(sort_key).alias("claim"))
    )
    edges_df = checkpoint(link_fingerprints(distinct_df, max_distance).distinct())
    roots_df = find_connected_components(edges_df, []).withColumnRenamed(
        "node", "fingerprint"
    )
    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("parent", "fingerprint")
    )
    representative_key = F.min("claim")["row_key"].alias("keeper")
    representatives_df = with_group_aggregates(
        components_df.withColumnRenamed(SALT_COLUMN, "stripes"),
        ["root"],
        "fingerprint",
        representative_key,
    )
    return join_summaries(
        salted_df,
        representatives_df.select(
            "fingerprint", "keeper", col("stripes").alias(SALT_COLUMN)
        ),
        ["fingerprint"],
    )


def _build_bucket_masks(
    n_fingerprints: int, max_distance: int, tile_size: int
) -> list[int]:
    """Build signed bit masks such that any two close fingerprints are equal under at least one mask.

    The bits are split into blocks, and each mask omits ``max_distance`` of them. Uses the fewest blocks that keep the
    average bucket size well below ``tile_size``.
    """
    n_blocks = max_distance + 1
    while n_blocks < 2 * max_distance and 4 * n_fingerprints > tile_size * 2 ** (
        _BITS * (1 - max_distance / n_blocks)
    ):
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(first_bit, _BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return (
        np.uint64(list(map(sum, combinations(blocks, n_blocks - max_distance))))
        .view(np.int64)
        .tolist()
    )


def _spanning_links(groups: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Link each fingerprint to the minimum fingerprint reachable through close pairs within these groups."""
    fingerprints, members = np.unique(groups.flatten().to_numpy(), return_inverse=True)
    unsigned = fingerprints.view(np.uint64)
    pivot_table = np.bitwise_count(unsigned[:, None] ^ PIVOTS).astype(np.int8)

    # After sorting by distance to the first pivot, a member's candidates are the next few members of its group.
    sort_keys = (
        np.repeat(4 * _BITS * np.arange(len(groups)), groups.value_lengths())
        + pivot_table[members, 0]
    )
    order = np.argsort(sort_keys)
    members = members[order]
    sort_keys = sort_keys[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")

    parents = np.arange(len(fingerprints))
    active, offset = np.arange(len(members)), 1
    while len(active := active[active + offset < window_ends[active]]):
        left = members[active]
        right = members[active + offset]
        is_candidate = (
            np.abs(pivot_table.take(left, 0) - pivot_table.take(right, 0)).max(axis=1)
            <= max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_close = np.bitwise_count(unsigned[left] ^ unsigned[right]) <= max_distance
        _union(parents, left[is_close], right[is_close])
        offset += 1

    non_roots = np.flatnonzero(parents != np.arange(len(fingerprints)))
    return pa.record_batch(
        {
            "node": fingerprints[non_roots],
            "parent": fingerprints[_find(parents, non_roots)],
        }
    )


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    current = parents[nodes]
    while ((next_nodes := parents[current]) != current).any():
        parents[current] = parents[next_nodes]
        current = next_nodes
    return current


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find(parents, left)
        right = _find(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


pickle_modules_by_value(__name__)
