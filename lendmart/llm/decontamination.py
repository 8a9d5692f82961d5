"""Detect benchmark items that have leaked into documents.

A SimHash fingerprint is computed for a sliding window at every word position of every document, with the window size
derived from the item length. Item windows are indexed by the four 16-bit blocks of their fingerprints (multi-index
hashing, Norouzi et al., 2012). Two fingerprints within Hamming distance ``radius`` differ by at most ``radius // 4``
bits in some block, so block lookups have no false negatives. Each candidate is then verified exactly, using the
weighted containment of the item's word shingles in the surrounding text.

Matching ignores case and punctuation. Items are broadcast in bounded shards to avoid shuffling documents.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from lendmart.llm.batches import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from lendmart.llm.corpus import join_on_row_key, to_keyed_rows, row_key, text_or_empty
from lendmart.llm.words import WordBatch, hash_strings, split_words
from lendmart.operators.skew import with_group_aggregates
from lendmart.shipping import pickle_modules_by_value
from lendmart.sources.storage import checkpoint

# Items of similar length share a window size to limit passes per document. SimHash sums over 63 words fit in a byte.
WINDOW_SIZES = (1, 2, 3, 4, 5, 7, 9, 12, 15, 19, 24, 31, 39, 49, 63)

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_NEUTRAL_VOTE = 2
_SHORT_WORD_BYTES = 3
_WINDOWS_PER_BATCH = 1 << 14
_LEAKS_SCHEMA = (
    "doc_id long, digest long, item_id long, similarity double, first_word long"
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection settings. A leak is a passage containing at least ``min_similarity`` of an item's shingle weight.

    Each shingle is weighted by the inverse of the number of items containing it, which down-weights boilerplate.
    ``shard_words`` limits how much of the benchmark is indexed at once and does not affect the result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    shard_words: int = 500_000

    def window_size(self, n_words: int) -> int:
        """Return the largest window size that fits the shortest excerpt counting as a leak, guaranteeing a match."""
        min_excerpt_words = (
            math.ceil(self.min_similarity * (n_words - self.shingle_words + 1))
            + self.shingle_words
            - 1
        )
        return max(size for size in WINDOW_SIZES if size <= min_excerpt_words)


def find_leaks(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document and leaked item, with the ``similarity`` and ``first_word`` of the best match.

    ``items`` has columns (item_id, text). Items with identical words are deduplicated, keeping the lowest id. Items
    that are null or shorter than one shingle never match.
    """
    return _search_all_shards(docs, items, config).select(
        "row_key.doc_id", "item_id", "similarity", "first_word"
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match's ``similarity`` and ``item_id`` per row.

    Ties are broken by lowest item id. Clean rows, including null or empty texts, have similarity 0 and a null item id.
    Rows with null or duplicate ids each get a result, and other columns are ignored. If ``items`` is empty, every row
    is clean.
    """
    leaks = _search_all_shards(docs, items, config)
    summary = (
        leaks.distinct()
        .groupBy("row_key")
        .agg(
            count("*").alias("n_items"),
            F.max("similarity").alias("similarity"),
            F.min(struct(-col("similarity"), "item_id"))["item_id"].alias("item_id"),
        )
    )
    joined = join_on_row_key(
        docs.select(row_key()), summary, leaks.count(), "left"
    ).fillna(0, ["n_items", "similarity"])
    return joined.selectExpr(
        "row_key.doc_id",
        "n_items > 0 AS contaminated",
        "n_items",
        "similarity",
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows that contain no benchmark item."""
    leaks = _search_all_shards(docs, items, config)
    return join_on_row_key(
        to_keyed_rows(docs), leaks.select("row_key"), leaks.count(), "left_anti"
    ).select("row.*")


def window_fingerprints(
    words: WordBatch, sizes: Sequence[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the SimHash of every window as (size, start position, fingerprints). Short words get half weight."""
    signs = (
        2
        * np.unpackbits(hash_strings(words.vocabulary).view(np.uint8))
        .view(np.int8)
        .reshape(-1, 64)
        - 1
    )
    weights = np.where(
        pc.binary_length(words.vocabulary).to_numpy() > _SHORT_WORD_BYTES, 2, 1
    ).astype(np.int8)
    # Sum eight one-byte counters as one uint64. Carries between bytes cancel out when prefix sums are subtracted.
    votes = (_NEUTRAL_VOTE + signs * weights[:, None]).view(np.uint64)
    for batch_start in range(0, len(words.uses), _WINDOWS_PER_BATCH):
        word_ids = words.uses[
            batch_start : batch_start + _WINDOWS_PER_BATCH + WINDOW_SIZES[-1]
        ]
        prefix_sums = np.zeros((len(word_ids) + 1, 8), np.uint64)
        np.cumsum(votes.take(word_ids, axis=0), axis=0, out=prefix_sums[1:])
        for size in sizes:
            window_sums = (prefix_sums[size:] - prefix_sums[:-size])[
                :_WINDOWS_PER_BATCH
            ].view(np.uint8)
            yield size, batch_start, np.packbits(
                window_sums > _NEUTRAL_VOTE * size
            ).view(np.uint64)


class HammingIndex:
    """Multi-index hash for exact Hamming radius search. Each block is indexed under all values in its block radius."""

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        ).astype(np.uint16)
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ masks).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            entries = (np.argsort(keys, kind="stable") // len(masks)).astype(np.int32)
            self._tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), entries)
            )

    def within_radius(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of matching query and index positions. A pair may be yielded once per block."""
        for block, (is_occupied, offsets, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(is_occupied.take(block))
            keys = block[hits].astype(np.intp)
            starts = offsets.take(keys)
            counts = offsets.take(keys + 1) - starts
            query_idx = np.repeat(hits, counts)
            entry_idx = entries.take(concat_ranges(starts, counts))
            is_match = (
                np.bitwise_count(
                    queries.take(query_idx) ^ self._fingerprints.take(entry_idx)
                )
                <= self._radius
            )
            yield query_idx[is_match], entry_idx[is_match]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T


def _locate_windows(
    words: WordBatch, positions: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row in which each window starts and whether the window ends within that row."""
    rows = np.searchsorted(words.offsets, positions, "right") - 1
    return rows, positions + size <= words.offsets[rows + 1]


class _ItemShard:
    """A shard of items (item_id, space-joined words, shingle weights), with one index per window size."""

    def __init__(
        self, items: list[tuple[int, str, list[float]]], config: LeakSearchConfig
    ) -> None:
        self._items = items
        self._search = config
        self._indexes = {}
        sizes = np.array(
            [config.window_size(text.count(" ") + 1) for _, text, _ in items]
        )
        for size in np.unique(sizes).tolist():
            item_indices = np.flatnonzero(sizes == size)
            words = split_words(
                pa.array([items[item_idx][1] for item_idx in item_indices])
            )
            fingerprints = np.concatenate(
                [batch for _, _, batch in window_fingerprints(words, [size])]
            )
            rows, in_bounds = _locate_windows(words, np.arange(len(fingerprints)), size)
            starts = np.flatnonzero(in_bounds) - words.offsets[rows[in_bounds]]
            self._indexes[size] = (
                HammingIndex(fingerprints[in_bounds], config.radius),
                item_indices[rows[in_bounds]],
                starts,
            )

    def leaks(self, words: WordBatch) -> list[tuple[int, int, float, int]]:
        """Return (row, item_id, similarity, first word) for the best match of each text and leaked item."""
        best_matches: dict[tuple[int, int], tuple[float, int]] = {}
        for row, item_idx, start in sorted(self._candidates(words)):
            best_similarity, _ = best_matches.get((row, item_idx), (0.0, 0))
            if (
                best_similarity < 1
                and (match := self._verify(words, row, item_idx, start))[0]
                > best_similarity
            ):
                best_matches[row, item_idx] = match
        matches = (
            (row, self._items[item_idx][0], *match)
            for (row, item_idx), match in best_matches.items()
        )
        return [leak for leak in matches if leak[2] >= self._search.min_similarity]

    def _candidates(self, words: WordBatch) -> set[tuple[int, int, int]]:
        """Return (row, item index, implied item start) for each window within the radius of an item window."""
        candidates = set()
        for size, batch_start, fingerprints in window_fingerprints(
            words, list(self._indexes)
        ):
            index, item_indices, starts = self._indexes[size]
            for query_idx, entry_idx in index.within_radius(fingerprints):
                rows, in_bounds = _locate_windows(words, batch_start + query_idx, size)
                hits = np.array(
                    [
                        rows,
                        item_indices[entry_idx],
                        batch_start
                        + query_idx
                        - words.offsets[rows]
                        - starts[entry_idx],
                    ]
                )
                candidates.update(zip(*hits[:, in_bounds].tolist()))
        return candidates

    def _verify(
        self, words: WordBatch, row: int, item_idx: int, start: int
    ) -> tuple[float, int]:
        """Return the weighted containment and first matched position near ``start``, with a margin for insertions."""
        _, text, weights = self._items[item_idx]
        item_words = text.split(" ")
        margin = self._search.shingle_words
        low = max(start - margin, 0)
        high = start + len(item_words) + margin
        passage = words.vocabulary.take(
            words.uses[words.offsets[row] : words.offsets[row + 1]][low:high]
        )
        positions = defaultdict(deque)
        for pos, shingle in enumerate(
            self._shingles(passage.to_numpy(zero_copy_only=False)), low
        ):
            positions[shingle].append(pos)
        matched_weight, first_word = 0.0, high
        for shingle, weight in zip(self._shingles(item_words), weights):
            if positions[shingle]:
                matched_weight = matched_weight + weight
                first_word = min(first_word, positions[shingle].popleft())
        return round(matched_weight / sum(weights), 9), first_word

    def _shingles(self, words: Sequence[str]) -> Iterator[tuple[str, ...]]:
        return zip(*(words[offset:] for offset in range(self._search.shingle_words)))


def _weighted_items(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return the id, space-joined words and ordered shingle weights of each distinct item."""

    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"])
            word_lists = list_array(words.offsets, words.vocabulary.take(words.uses))
            yield pa.record_batch({"item_id": batch["item_id"], "words": word_lists})

    texts = items.select(col("item_id").cast("long"), text_or_empty().alias("text"))
    tokenized = texts.mapInArrow(normalize, "item_id long, words array<string>").filter(
        F.size("words") >= shingle_words
    )
    deduplicated = tokenized.groupBy("words").agg(F.min("item_id").alias("item_id"))
    keyed_items = checkpoint(
        deduplicated.withColumn("item", monotonically_increasing_id())
    )
    positions = sequence(lit(1), F.size("words") - shingle_words + 1)
    hashes = transform(
        positions, lambda pos: xxhash64(F.slice("words", pos, shingle_words))
    )
    shingles = keyed_items.select("item", posexplode(hashes).alias("place", "shingle"))
    postings = shingles.groupBy("shingle", "item").agg(
        collect_list("place").alias("places")
    )
    weighted = with_group_aggregates(
        postings, ["shingle"], "item", (1 / count("*")).alias("weight")
    )
    ordered_weights = sort_array(collect_list(struct("place", "weight")))[
        "weight"
    ].alias("weights")
    item_weights = (
        weighted.withColumn("place", explode("places"))
        .groupBy("item")
        .agg(ordered_weights)
    )
    return keyed_items.join(item_weights, "item").select(
        "item_id", array_join("words", " "), "weights"
    )


def _shard_items(items: DataFrame, config: LeakSearchConfig) -> Iterator[list[tuple]]:
    """Yield shards of at most ``shard_words`` shingles, or of one oversized item. Always yields at least one shard."""
    shard, n_shingles = [], 0
    for item in _weighted_items(items, config.shingle_words).toLocalIterator(
        prefetchPartitions=True
    ):
        if shard and n_shingles + len(item.weights) > config.shard_words:
            yield shard
            shard, n_shingles = [], 0
        shard.append(tuple(item))
        n_shingles += len(item.weights)
    yield shard


def _search_all_shards(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    keyed_docs = docs.select(row_key(), text_or_empty().alias("text")).select(
        "row_key.*", "text"
    )
    leaks = reduce(
        DataFrame.union,
        (
            _search_shard(keyed_docs, shard, config)
            for shard in _shard_items(items, config)
        ),
    )
    return checkpoint(
        leaks.withColumn("row_key", struct("doc_id", "digest")).drop("doc_id", "digest")
    )


def _search_shard(
    keyed_docs: DataFrame, items: list[tuple], config: LeakSearchConfig
) -> DataFrame:
    broadcast_items = keyed_docs.sparkSession.sparkContext.broadcast(items)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _ItemShard(broadcast_items.value, config)
        for batch in slice_text_batches(batches):
            if leaks := shard.leaks(split_words(batch["text"])):
                rows, item_ids, similarities, first_words = map(list, zip(*leaks))
                item_ids = pa.array(item_ids, pa.int64())
                leak_columns = {
                    "item_id": item_ids,
                    "similarity": similarities,
                    "first_word": first_words,
                }
                yield pa.record_batch(
                    {name: batch[name].take(rows) for name in ("doc_id", "digest")}
                    | leak_columns
                )

    return keyed_docs.mapInArrow(scan_partition, _LEAKS_SCHEMA)


pickle_modules_by_value(__name__)
