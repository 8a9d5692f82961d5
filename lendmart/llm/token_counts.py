"""Count tokens and update the counts incrementally after edits, without re-encoding entire texts.

Each document has a segment tree. A leaf stores the character and token counts of a run of pre-tokens, and each
internal node stores the sums of its children. The leaves affected by an edit are located using the character sums.
Only those leaves are re-encoded, with enough context to keep their boundaries stable, and their ancestors are updated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, struct

from lendmart.llm.batches import slice_text_batches, to_utf8_bytes
from lendmart.llm.corpus import document_id, text_or_empty
from lendmart.llm.tokenizer import (
    SPLIT_CONTEXT,
    Encoder,
    get_encoder,
    broadcast_tokenizer,
)
from lendmart.shipping import pickle_modules_by_value

SEGMENTS_PER_LEAF = 16
# Insertions can grow leaves to this many segments before the tree is rebuilt from its stored counts.
MAX_SEGMENTS_PER_LEAF = 64

_CHARS, _TOKENS = 0, 1
_EDITS_TYPE = "array<struct<start:long,end:long,replacement:string>>"
_COUNTS_SCHEMA = (
    "n_tokens long, n_tokens_before long, n_edits long, reencoded_chars long"
)
_RESULT_SCHEMA = f"doc_id long, text string, tree binary, {_COUNTS_SCHEMA}"


class Edit(NamedTuple):
    start: int
    end: int
    replacement: str


class EditRegion(NamedTuple):
    """A range of adjacent leaves, with the character range they cover and the edits within it."""

    leaves: range
    start: int
    end: int
    edits: list[Edit]


class CountTree:
    """An array-backed segment tree of (characters, tokens). Node 1 is the root; node n has children 2n and 2n + 1."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> CountTree:
        leaf_capacity = 1 << (max(len(leaves), 1) - 1).bit_length()
        tree = cls(np.zeros((2 * leaf_capacity, 2), "<i4"))
        tree._set_leaves(0, leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> CountTree:
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    @property
    def n_tokens(self) -> int:
        return int(self.nodes[1, _TOKENS])

    def regions(self, edits: Iterable[Edit]) -> list[EditRegion]:
        """Return the disjoint regions affected by sorted, disjoint edits. No edit can move a region's boundaries."""
        regions: list[EditRegion] = []
        for edit in edits:
            first_leaf, start, _ = self._leaf_at(edit.start - SPLIT_CONTEXT)
            last_leaf, _, end = self._leaf_at(edit.end + SPLIT_CONTEXT)
            region_edits = []
            if regions and first_leaf in regions[-1].leaves:
                previous = regions.pop()
                first_leaf = previous.leaves.start
                start = previous.start
                region_edits = previous.edits
            region_edits.append(edit)
            regions.append(
                EditRegion(range(first_leaf, last_leaf + 1), start, end, region_edits)
            )
        return regions

    def refill(self, leaves: range, bounds: np.ndarray) -> None:
        """Distribute the segments delimited by ``bounds`` across ``leaves``. Only later leaves can be renumbered."""
        if len(bounds) - 1 <= MAX_SEGMENTS_PER_LEAF * len(leaves):
            self._set_leaves(leaves.start, _build_leaves(bounds, len(leaves)))
        else:
            old_leaves = self.nodes[len(self.nodes) // 2 :]
            suffix = old_leaves[leaves.stop :]
            spliced = np.concatenate(
                [
                    old_leaves[: leaves.start],
                    _build_leaves(bounds),
                    suffix[suffix[:, _CHARS] > 0],
                ]
            )
            self.nodes = self.over(spliced).nodes

    def _leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing ``position``, which is clamped to the text."""
        char_counts = self.nodes[:, _CHARS]
        leaf_capacity = len(self.nodes) // 2
        position = min(max(position, 0), int(char_counts[1]) - 1)
        node, start = 1, 0
        while node < leaf_capacity:
            node *= 2
            if position >= start + char_counts[node]:
                start += int(char_counts[node])
                node += 1
        return node - leaf_capacity, start, start + int(char_counts[node])

    def _set_leaves(self, first_leaf: int, leaves: np.ndarray) -> None:
        low = len(self.nodes) // 2 + first_leaf
        high = low + len(leaves)
        self.nodes[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            self.nodes[low:high] = (
                self.nodes[2 * low : 2 * high : 2]
                + self.nodes[2 * low + 1 : 2 * high : 2]
            )


def count_tokens(
    docs: DataFrame, edits: Column | None = None, tokenizer_path: str | None = None
) -> DataFrame:
    """Build each row's tree and apply optional ``edits``, an array of (start, end, replacement) in code points.

    Returns ``doc_id``, the edited ``text`` with its ``tree`` and ``n_tokens``, ``n_tokens_before``, ``n_edits`` and
    ``reencoded_chars``. Store the result to pass to ``apply_edits`` later. Null or empty text has no tokens. Rows with
    null or duplicate ids are preserved, other columns are ignored, and empty input gives an empty result.

    All offsets refer to the original text and are clamped to its bounds. Edits are applied in (start, end, replacement)
    order; an edit that overlaps an earlier one is trimmed to start where that one ends. A null replacement deletes the
    span, and an edit with a null offset is ignored.
    """
    return _update_counts(
        docs, lit(None), lit(None) if edits is None else edits, tokenizer_path
    )


def apply_edits(
    counts_df: DataFrame, edits_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Apply a table of edits (doc_id, start, end, replacement) to a previous result, returning the same schema.

    Edits are deduplicated, and edits with unknown or null ids are ignored. Unedited texts are not re-encoded.
    """
    edits_by_doc_df = edits_df.groupBy("doc_id").agg(
        collect_set(struct("start", "end", "replacement")).alias("edits")
    )
    joined_df = counts_df.select("doc_id", "text", "tree").join(
        edits_by_doc_df, "doc_id", "left"
    )
    return _update_counts(joined_df, col("tree"), col("edits"), tokenizer_path)


def _update_counts(
    df: DataFrame, tree: Column, edits: Column, tokenizer_path: str | None
) -> DataFrame:
    tokenizer = broadcast_tokenizer(df.sparkSession, tokenizer_path)

    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield _update_batch(batch, get_encoder(tokenizer))

    columns = (
        text_or_empty().alias("text"),
        tree.cast("binary").alias("tree"),
        edits.cast(_EDITS_TYPE).alias("edits"),
    )
    return df.select(document_id(), *columns).mapInArrow(
        update_partition, _RESULT_SCHEMA
    )


def _update_batch(batch: pa.RecordBatch, encoder: Encoder) -> pa.RecordBatch:
    new_bounds = iter(
        _segment_bounds(batch["text"].filter(batch["tree"].is_null()), encoder)
    )
    serialized_trees = batch["tree"].to_pylist()
    trees = [
        (
            CountTree.from_bytes(tree)
            if tree
            else CountTree.over(_build_leaves(next(new_bounds)))
        )
        for tree in serialized_trees
    ]
    n_tokens_before = [tree.n_tokens for tree in trees]

    texts = batch["text"].to_pylist()
    edits = [
        _to_disjoint_edits(raw_edits or [], len(text))
        for raw_edits, text in zip(batch["edits"].to_pylist(), texts)
    ]
    dirty_regions = [
        (row, region)
        for row, tree in enumerate(trees)
        for region in reversed(tree.regions(edits[row]))
    ]
    region_texts = [
        _apply_text_edits(texts[row], region.edits, region.start, region.end)
        for row, region in dirty_regions
    ]
    reencoded_chars = [0] * len(trees)
    for (row, region), bounds in zip(
        dirty_regions, _segment_bounds(pa.array(region_texts, pa.string()), encoder)
    ):
        trees[row].refill(region.leaves, bounds)
        reencoded_chars[row] += int(bounds[-1, _CHARS] - bounds[0, _CHARS])

    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": [
                _apply_text_edits(text, doc_edits, 0, len(text))
                for text, doc_edits in zip(texts, edits)
            ],
            "tree": [tree.nodes.tobytes() for tree in trees],
            "n_tokens": [tree.n_tokens for tree in trees],
            "n_tokens_before": n_tokens_before,
            "n_edits": list(map(len, edits)),
            "reencoded_chars": reencoded_chars,
        }
    )


def _segment_bounds(texts: pa.Array, encoder: Encoder) -> list[np.ndarray]:
    """Return the cumulative (characters, tokens) counts at each text's segment boundaries."""
    encoded = encoder.encode(texts)
    continuation_bytes = np.flatnonzero(to_utf8_bytes(texts)[0] >> 6 == 0b10)
    char_offsets = encoded.segment_bytes - np.searchsorted(
        continuation_bytes, encoded.segment_bytes
    )
    bounds = np.column_stack([char_offsets, encoded.segment_tokens])
    first_segments = encoded.first_segments.tolist()
    return [
        bounds[start : end + 1]
        for start, end in zip(first_segments, first_segments[1:])
    ]


def _build_leaves(bounds: np.ndarray, n_leaves: int | None = None) -> np.ndarray:
    """Distribute segments evenly across ``n_leaves`` leaves, or as many as needed by default."""
    n_segments = len(bounds) - 1
    n_leaves = n_leaves or n_segments // SEGMENTS_PER_LEAF + 1
    leaf_bounds = bounds[np.arange(n_leaves + 1) * n_segments // n_leaves]
    return leaf_bounds[1:] - leaf_bounds[:-1]


def _to_disjoint_edits(raw_edits: list[dict | None], text_length: int) -> list[Edit]:
    valid_edits = (
        edit
        for edit in raw_edits
        if edit and edit["start"] is not None and edit["end"] is not None
    )
    edits, max_end = [], 0
    for start, end, replacement in sorted(
        (edit["start"], edit["end"], edit["replacement"] or "") for edit in valid_edits
    ):
        start = min(max(start, max_end), text_length)
        max_end = min(max(end, start), text_length)
        edits.append(Edit(start, max_end, replacement))
    return edits


def _apply_text_edits(text: str, edits: Iterable[Edit], start: int, end: int) -> str:
    parts = []
    for edit in edits:
        parts += (text[start : edit.start], edit.replacement)
        start = edit.end
    return "".join([*parts, text[start:end]])


pickle_modules_by_value(__name__)
