"""Split batches of texts into lowercase words, ignoring punctuation, and hash the words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from lendmart.llm.batches import lengths_to_offsets, to_utf8_bytes, from_utf8_bytes
from lendmart.shipping import pickle_modules_by_value

# Non-ASCII punctuation becomes a space. Han and kana are written without spaces, so each character becomes a word.
_SEPARATE_CHARS_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pN\pM\x00-\x7f]"
_IS_WORD_BYTE = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a batch. ``uses`` indexes into ``vocabulary``; ``offsets`` marks text boundaries."""

    vocabulary: pa.Array
    uses: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into lowercase words, defined as runs of letters, combining marks and digits."""
    data, text_offsets = to_utf8_bytes(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _SEPARATE_CHARS_PATTERN, r" \1 "
        )
    )
    in_word = np.frombuffer(data.tobytes().translate(_IS_WORD_BYTE), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = from_utf8_bytes(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return WordBatch(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, values), np.uint64, len(values))


pickle_modules_by_value(__name__)
