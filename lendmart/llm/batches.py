"""Helpers for ragged data in Arrow batches, stored as a flat values array with row offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendmart.shipping import pickle_modules_by_value

# Limit how much text a task processes at once, since intermediate arrays use tens of bytes per byte of text.
SLICE_BYTES = 2 << 20


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``SLICE_BYTES`` of ``text``. An oversized row gets its own slice."""
    for batch in batches:
        yield from slice_batch(batch, pc.binary_length(batch["text"]).to_numpy())


def slice_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose ``row_sizes`` total at most ``SLICE_BYTES``. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(row_sizes)
    start = 0
    while start < batch.num_rows:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1,
        )
        yield batch.slice(start, end - start)
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def to_utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of non-null strings, along with their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of ``to_utf8_bytes``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


pickle_modules_by_value(__name__)
