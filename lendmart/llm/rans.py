"""Compress blocks of token ids with interleaved range asymmetric numeral systems (Duda, 2013; Giesen, 2014).

Token i is assigned to lane i modulo the number of lanes. Each lane has a 64-bit state, and all lanes share one stream
of 32-bit words, so numpy can vectorize across lanes. Every ``STEPS`` tokens per lane, a checkpoint records the states,
the stream offset and a CRC-32 of the ids up to the next checkpoint. Each such *chunk* can be decoded and verified
independently.

A block consists of a ``_HEADER``, the checkpoints and the words, all little-endian.
"""

from __future__ import annotations

import zlib

import numpy as np

from lendmart.shipping import pickle_modules_by_value

SCALE_BITS = 20
MAX_LANES = 2048
STEPS = 256

_MAGIC = b"rAN1"
_HEADER = np.dtype(
    [
        ("magic", "S4"),
        ("table_crc", "<u4"),
        ("n_tokens", "<u4"),
        ("lanes", "<u4"),
        ("steps", "<u4"),
    ]
)
_LOWEST_STATE = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


def quantize(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to ``2 ** SCALE_BITS``, with at least 1 for every observed id."""
    is_observed = counts > 0
    remaining_slots = (1 << SCALE_BITS) - int(is_observed.sum())
    if remaining_slots < 0:
        raise ValueError(f"At most {1 << SCALE_BITS} different ids can be coded.")
    frequencies = is_observed + (counts * (remaining_slots / counts.sum())).astype(
        np.int64
    )
    frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
    return frequencies


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("first_word", "<u4"), ("crc", "<u4"), ("states", "<u8", (n_lanes,))]
    )


class RansCoder:
    """Encodes and decodes blocks using a static frequency table indexed by token id."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequencies = frequencies.astype("<u8")
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )
        self._crc = zlib.crc32(self._frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        ids = np.ascontiguousarray(ids, "<u4")
        n_lanes = min(MAX_LANES, len(ids) // STEPS + 1)
        chunk_size = n_lanes * STEPS
        checkpoints = np.zeros(-(-len(ids) // chunk_size), _checkpoint_dtype(n_lanes))
        states = np.full(n_lanes, _LOWEST_STATE, np.uint64)
        emitted_words, n_words = [], 0
        # rANS decodes in reverse order, so encode from the last token to the first.
        for offset in reversed(range(0, len(ids), n_lanes)):
            step_ids = ids[offset : offset + n_lanes].astype(np.intp)
            state = states[: len(step_ids)]
            frequency = self._frequencies.take(step_ids)
            renorm_lanes = np.flatnonzero(state >> (63 - SCALE_BITS) >= frequency)
            emitted_words.append(state[renorm_lanes].astype("<u4"))
            n_words += len(renorm_lanes)
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << SCALE_BITS) + remainder + self._starts.take(step_ids)
            )
            if offset % chunk_size == 0:
                checkpoints[offset // chunk_size] = (
                    n_words,
                    zlib.crc32(ids[offset : offset + chunk_size]),
                    states,
                )
        checkpoints["first_word"] = n_words - checkpoints["first_word"]
        header = np.array((_MAGIC, self._crc, len(ids), n_lanes, STEPS), _HEADER)
        return b"".join(
            part.tobytes() for part in (header, checkpoints, *reversed(emitted_words))
        )

    def decode(
        self, block: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the ids from ``start`` to ``end``, decoding only the chunks that contain them."""
        try:
            magic, table_crc, n_tokens, n_lanes, n_steps = np.frombuffer(
                block, _HEADER, 1
            )[0].item()
            if (magic, table_crc) != (_MAGIC, self._crc):
                raise ValueError("it has another format or frequency table")
            chunk_size, end = n_lanes * n_steps, n_tokens if end is None else end
            checkpoints = np.frombuffer(
                block,
                _checkpoint_dtype(n_lanes),
                -(-n_tokens // chunk_size),
                _HEADER.itemsize,
            )
            words = np.frombuffer(
                block, "<u4", offset=_HEADER.itemsize + checkpoints.nbytes
            )
            decoded = [
                self._decode_stretch(
                    checkpoints[i], words, min(chunk_size, n_tokens - i * chunk_size)
                )
                for i in range(start // chunk_size, -(-end // chunk_size))
            ]
        except (ValueError, IndexError, ZeroDivisionError) as error:
            raise CorruptBlockError(
                f"A token block cannot be decoded: {error}"
            ) from error
        return np.concatenate([np.zeros(0, "<u4"), *decoded])[start % chunk_size :][
            : end - start
        ]

    def _decode_stretch(
        self, checkpoint: np.void, words: np.ndarray, n_tokens: int
    ) -> np.ndarray:
        states = checkpoint["states"].copy()
        word_offset = int(checkpoint["first_word"])
        ids = np.empty(n_tokens, "<u4")
        for offset in range(0, n_tokens, len(states)):
            state = states[: n_tokens - offset]
            slot = state & ((1 << SCALE_BITS) - 1)
            ids[offset : offset + len(state)] = step_ids = self._id_of_slot.take(
                slot.view(np.int64)
            ).astype(np.intp)
            state[:] = (
                self._frequencies.take(step_ids) * (state >> SCALE_BITS)
                + slot
                - self._starts.take(step_ids)
            )
            renorm_lanes = np.flatnonzero(state < _LOWEST_STATE)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[word_offset : word_offset + len(renorm_lanes)]
            )
            word_offset += len(renorm_lanes)
        if zlib.crc32(ids) != checkpoint["crc"]:
            raise ValueError("a checksum does not match")
        return ids


pickle_modules_by_value(__name__)
