"""Encode texts with a byte-level BPE tokenizer from the ``tokenizers`` library, caching the ids of each distinct word.

These tokenizers split a text into pre-tokens and never merge across them. This module splits texts into *segments* at
positions that are guaranteed to be pre-token boundaries, regardless of the rest of the text. The library encodes only
the segments missing from the worker's cache, and the ids are identical to those from encoding the whole text.
"""

from __future__ import annotations

import codecs
import json
import os
import zlib
from collections.abc import Callable
from itertools import chain, count, pairwise, repeat
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lendmart.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    to_utf8_bytes,
    from_utf8_bytes,
)
from lendmart.shipping import pickle_modules_by_value

DEFAULT_FILE = "byte_bpe_50k.json"
# A split point depends on at most this many characters of context on each side.
SPLIT_CONTEXT = 2
# A worker clears its segment cache once it reaches about this many bytes.
MEMORY_BYTES = 100 << 20
_BYTES_PER_ENTRY = 130
_SEGMENTS_PER_CALL = 64

# Latin and Cyrillic letters that are stable across Unicode versions. A matching segment is a single pre-token.
_ONE_WORD = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"
# This byte never occurs in valid UTF-8, so no merge rule spans it.
_SEPARATOR = b"\xff"
# A byte-level vocabulary maps printable Latin-1 bytes to themselves, and the rest to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)

_LETTER, _VISIBLE, _NEVER_BLANK, _STOP, _SPACE, _NEWLINE = (
    1 << bit for bit in range(6)
)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def _byte_flags(byte: int) -> int:
    char = bytes([byte])
    return (
        _LETTER * char.isalpha()
        | _VISIBLE * (0x20 < byte < 0x7F)
        | _NEVER_BLANK * (byte > 0x20 and byte not in _WHITESPACE_LEAD_BYTES)
        | _STOP * (char in b".,;:!?#$%&*)\n")
        | _SPACE * (char == b" ")
        | _NEWLINE * (char == b"\n")
    )


_BYTE_FLAGS = bytes(map(_byte_flags, range(256)))


def find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of every segment in a batch of texts, followed by the end offset of the data."""
    flags = np.frombuffer(data.tobytes().translate(_BYTE_FLAGS), np.uint8)
    is_letter, is_visible, is_non_whitespace, is_delimiter, is_space, is_newline = (
        (flags & flag).astype(bool)
        for flag in (_LETTER, _VISIBLE, _NEVER_BLANK, _STOP, _SPACE, _NEWLINE)
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = is_space[:-1] & is_non_whitespace[1:]
    is_split[1:-1] |= is_letter[:-1] & is_delimiter[1:]
    is_split[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_non_whitespace[2:]
    # Discard splits next to a text boundary, where the checks above read bytes from the adjacent text.
    is_split[np.clip([text_offsets - 1, text_offsets + 1], 0, len(data))] = False
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Validate and broadcast a tokenizer file. ``path`` defaults to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    ).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    data, offsets = to_utf8_bytes(
        pa.array([f"00{token['content']}00" for token in added_tokens], pa.string())
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(config[step] for step in ("normalizer", "truncation", "padding"))
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(token["content"].strip().isalpha() for token in added_tokens)
        or len(find_split_points(data, offsets)) > len(offsets)
    ):
        raise ValueError(
            "Only byte-level BPE tokenizers that leave the text as it is are supported."
        )
    return spark.sparkContext.broadcast({"definition": definition})


def get_encoder(broadcast: Broadcast) -> Encoder:
    """Return this worker process's encoder. It is stored on the broadcast value so later tasks reuse its warm cache."""
    if "encoder" not in broadcast.value:
        broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
    return broadcast.value["encoder"]


class EncodedBatch(NamedTuple):
    """Token ids for a batch of texts. Each segment array has an extra trailing entry for the end offset."""

    ids: np.ndarray
    segment_bytes: np.ndarray
    segment_tokens: np.ndarray
    first_segments: np.ndarray

    def ended_by(self, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids with ``end_id`` appended to each text, and the offsets of the text boundaries."""
        offsets = self.segment_tokens[self.first_segments]
        return np.insert(self.ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


class Encoder:
    """Encodes texts without adding special tokens, caching the token ids of each segment."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        vocabulary = self._tokenizer.get_vocab()
        self._separator_id = vocabulary[_BYTE_TO_UNICODE[_SEPARATOR[0]]]
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._forget()

    def encode(self, texts: pa.Array) -> EncodedBatch:
        data, text_offsets = to_utf8_bytes(texts)
        split_points = find_split_points(data, text_offsets)
        segments = from_utf8_bytes(data, split_points).dictionary_encode()
        cache_indices = self._entries(segments.dictionary)
        starts = self._offsets[cache_indices]
        segment_indices = segments.indices.to_numpy()
        lengths = (self._offsets[cache_indices + 1] - starts).take(segment_indices)
        ids = self._ids.take(concat_ranges(starts.take(segment_indices), lengths))
        return EncodedBatch(
            ids,
            split_points,
            lengths_to_offsets(lengths),
            np.searchsorted(split_points, text_offsets),
        )

    def _entries(self, segments: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct segment, encoding and caching any misses."""
        if _BYTES_PER_ENTRY * len(self._known) + 2 * self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        keys = segments.cast(pa.binary()).to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._known.get, keys, repeat(-1)), np.int64, len(keys)
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_word = pc.match_substring_regex(segments.take(misses), _ONE_WORD).to_numpy(
            zero_copy_only=False
        )
        for positions, encode in (
            (misses[is_word], self._encode_words),
            (misses[~is_word], self._encode_any),
        ):
            cache_indices[positions] = len(self._known) + np.arange(len(positions))
            self._remember(keys[positions].tolist(), encode)
        return cache_indices

    def _remember(
        self, segments: list[bytes], encode: Callable[[list[bytes]], list[int]]
    ) -> None:
        chunks = (
            segments[i : i + _SEGMENTS_PER_CALL]
            for i in range(0, len(segments), _SEGMENTS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(encode, chunks)), "<u4")
        ids = ids[ids != self._separator_id]
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]),
            np.cumsum(list(map(len, segments))),
            "right",
        )
        write_offset = self._offsets[len(self._known)]
        self._ids = _write_with_resize(self._ids, write_offset, ids)
        self._offsets = _write_with_resize(
            self._offsets, len(self._known) + 1, write_offset + ends
        )
        self._known.update(zip(segments, count(len(self._known))))

    def _encode_words(self, words: list[bytes]) -> list[int]:
        """Pass whole pre-tokens directly to the BPE model, since pre-tokenization dominates the library's run time."""
        byte_level_text, _ = codecs.charmap_decode(
            _SEPARATOR.join(words), "strict", _BYTE_TO_UNICODE
        )
        return [token.id for token in self._model.tokenize(byte_level_text)]

    def _encode_any(self, segments: list[bytes]) -> list[int]:
        texts = [segment.decode() for segment in segments]
        return self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        ).ids

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.zeros(0, "<u4")
        self._offsets = np.zeros(1, np.int64)


def _write_with_resize(
    buffer: np.ndarray, offset: int, values: np.ndarray
) -> np.ndarray:
    """Write ``values`` into ``buffer`` at ``offset``, at least doubling its capacity if they do not fit."""
    if offset + len(values) > len(buffer):
        buffer = np.concatenate(
            [buffer, np.zeros(len(buffer) + len(values), buffer.dtype)]
        )
    buffer[offset : offset + len(values)] = values
    return buffer


def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the CRC-32 of each slice of ids, serialized as little-endian unsigned 32-bit integers."""
    ids = np.ascontiguousarray(ids, "<u4")
    return np.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
        np.int64,
    )


pickle_modules_by_value(__name__)
