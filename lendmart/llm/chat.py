"""Format conversations as training text with a loss mask, and parse that text back into turns.

Formatting is vectorized to avoid building strings per turn. For each batch, NumPy computes segment lengths, cumulative
offsets and byte positions, then copies the markers, roles and contents into a single Arrow buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lendmart.llm.batches import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_batch,
    slice_text_batches,
    to_utf8_bytes,
)
from lendmart.llm.corpus import text_or_empty
from lendmart.shipping import pickle_modules_by_value

# Each conversation produces one row, unless its turn numbers span multiple sections or its bytes span multiple parts.
TURNS_PER_SECTION = 256
BYTES_PER_PART = 4 << 20

_BYTES_PER_TURN = 32
_AUDITS_PER_BATCH = 4096
_FORMATTED_SCHEMA = "conv_id long, section long, part long, text string, loss_starts array<long>, loss_ends array<long>"
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Markers and ``reserved`` strings within a role or text are escaped by inserting ``escape`` after their first
    character, and ``escape`` itself is doubled. Escaping is reversible and prevents content from injecting turns.
    """

    turn_start: str = "<|turn|>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        control_tokens = self.controls()
        suffixes = tuple(
            token[i:] for token in control_tokens for i in range(1, len(token))
        )
        has_overlap = any(token.startswith(suffixes) for token in control_tokens)
        if (
            len(self.escape) != 1
            or has_overlap
            or any(len(token) < 2 or self.escape in token for token in control_tokens)
        ):
            raise ValueError(
                "Control strings need two characters or more, and must not overlap or hold the escape."
            )

    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escaped(self, strings: pa.Array) -> pa.Array:
        strings = pc.replace_substring(strings, self.escape, 2 * self.escape)
        for token in self.controls():
            strings = pc.replace_substring(
                strings, token, token[0] + self.escape + token[1:]
            )
        return strings

    def unescaped(self, content: str) -> str:
        return (
            re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", content)
            if self.escape in content
            else content
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text into one (role, text) pair per turn."""
        turns = (
            turn.removesuffix(self.turn_end).split(self.role_end)
            for turn in formatted.split(self.turn_start)[1:]
        )
        return [(self.unescaped(role), self.unescaped(text)) for role, text in turns]


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format rows (conv_id, turn, role, text) as (conv_id, section, part, text, loss_starts, loss_ends).

    Loss spans are code point offsets into the row's ``text`` and cover exactly the trained role's content. Very long
    conversations are split across tasks into multiple rows; concatenate them in (section, part) order to reassemble.

    Null roles and texts become empty strings, and null IDs form one conversation. Turns are sorted by turn number (nulls
    last), then role and text. Duplicate rows are kept, extra columns are ignored, and empty input produces empty output.
    """
    role = coalesce(col("role").cast("string"), lit(""))
    text = text_or_empty()
    rows = turns.select(
        col("conv_id").cast("long"),
        expr(
            f"coalesce(CAST(turn AS long) DIV {TURNS_PER_SECTION}, {2**63 - 1})"
        ).alias("section"),
        struct(
            col("turn").cast("long").alias("number"),
            role.alias("role"),
            text.alias("text"),
        ).alias("said"),
        (octet_length(role) + octet_length(text) + _BYTES_PER_TURN).alias("n_bytes"),
    )
    preceding_window = (
        Window.partitionBy("conv_id", "section")
        .orderBy("said")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows_with_part = rows.withColumn(
        "part",
        floor(
            coalesce(F.sum("n_bytes").over(preceding_window), lit(0)) / BYTES_PER_PART
        ),
    )
    parts = rows_with_part.groupBy("conv_id", "section", "part").agg(
        sort_array(collect_list("said")).alias("turns"),
        F.sum("n_bytes").alias("n_bytes"),
    )

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_batch(batch, batch["n_bytes"].to_numpy()):
                yield _format_batch(batch_slice, template)

    return parts.mapInArrow(format_partition, _FORMATTED_SCHEMA)


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted text and return counts and digests per conversation for reconciliation with the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the unescaped
    text in the loss spans. Hashing is sequential, so a conversation is streamed row by row through a single task.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in slice_text_batches(batches) for row in batch.to_pylist()
        )
        audit_rows = []
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            audit_rows.append(
                dict(
                    zip(
                        _AUDIT_SCHEMA.names,
                        (conv_id, *_audit_conversation(parts, template)),
                    )
                )
            )
            if len(audit_rows) == _AUDITS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(audit_rows, _AUDIT_SCHEMA)
                audit_rows = []
        yield pa.RecordBatch.from_pylist(audit_rows, _AUDIT_SCHEMA)

    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return sorted_parts.mapInArrow(audit_partition, from_arrow_schema(_AUDIT_SCHEMA))


def _format_batch(batch: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    turns = batch["turns"].flatten()
    turns_per_row = batch["turns"].value_lengths().to_numpy()
    turn_offsets = lengths_to_offsets(turns_per_row)
    segments = (
        pa.repeat(template.turn_start, len(turns)),
        template.escaped(turns.field("role")),
        pa.repeat(template.role_end, len(turns)),
        template.escaped(turns.field("text")),
        pa.repeat(template.turn_end, len(turns)),
    )
    segments_per_turn, content_idx = len(segments), 3

    byte_lengths = np.column_stack([pc.binary_length(segment) for segment in segments])
    byte_offsets = lengths_to_offsets(byte_lengths.ravel())
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    buffer_view = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments):
        buffer_view[
            concat_ranges(byte_offsets[i:-1:segments_per_turn], byte_lengths[:, i])
        ] = to_utf8_bytes(segment)[0]
    row_offsets = pa.py_buffer(
        byte_offsets[segments_per_turn * turn_offsets].astype(np.int32)
    )

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    row_starts = np.repeat(
        char_offsets[segments_per_turn * turn_offsets[:-1]], turns_per_row
    )
    is_trained_role = pc.equal(turns.field("role"), template.trained_role).to_numpy(
        zero_copy_only=False
    )
    span_offsets = lengths_to_offsets(is_trained_role)[turn_offsets]
    return pa.record_batch(
        {name: batch[name] for name in ("conv_id", "section", "part")}
        | {
            "text": pa.StringArray.from_buffers(batch.num_rows, row_offsets, buffer),
            "loss_starts": list_array(
                span_offsets,
                (char_offsets[content_idx::segments_per_turn] - row_starts)[
                    is_trained_role
                ],
            ),
            "loss_ends": list_array(
                span_offsets,
                (char_offsets[content_idx + 1 :: segments_per_turn] - row_starts)[
                    is_trained_role
                ],
            ),
        }
    )


def _audit_conversation(
    parts: Iterator[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    n_turns, loss_chars, formatted_chars = 0, 0, 0
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            n_turns += 1
            turns_digest.update(f"{role}\n{text}\n".encode())
        for start, end in zip(part["loss_starts"], part["loss_ends"]):
            loss_text = template.unescaped(part["text"][start:end])
            loss_chars += len(loss_text)
            loss_digest.update(loss_text.encode())
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )


pickle_modules_by_value(__name__)
