"""Pack documents into fixed-capacity training sequences with best-fit bin packing, splitting only oversized documents.

The algorithm runs in supersteps. Each one range-partitions and sorts the pending pieces together with the gaps
(remaining capacity) of open sequences, by descending size. In that order, each gap is pushed onto a stack and each
piece pops the top, which is the smallest free gap that fits it. Pieces competing for a gap are assigned to it and the
following gaps by rank. No task scans the full ordering: each row derives its stack height from its rank and a per-run
offset, and is matched among the rows at that height. The longest unmatched pieces open new sequences, the gaps are
updated, and the remaining pieces are retried in the next superstep.

The number of supersteps depends on the capacity and the length distribution, not on the number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from lendmart.llm.batches import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from lendmart.llm.corpus import select_texts
from lendmart.llm.tokenizer import compute_checksums, get_encoder, broadcast_tokenizer
from lendmart.shipping import pickle_modules_by_value
from lendmart.sources.storage import checkpoint

CAPACITY = 2048
# If the longest pending piece fits k times in a sequence, pieces that fit up to OPENING_BAND * k times may also open
# sequences. Shorter pieces are deferred to the new gaps. A wider band needs fewer supersteps but packs a bit less densely.
OPENING_BAND = 1.25

_PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return the packing plan: the rows of ``split_into_pieces`` with their ``sequence_id`` and ``offset``.

    A null or empty text occupies one token. Rows with null or duplicate ids are all packed, and pieces of equal length
    are ordered by id. Other columns are ignored. Empty input produces no sequences.
    """
    return pack_pieces(
        split_into_pieces(docs, capacity, eos_id, tokenizer_path), capacity
    )


def build_packed_sequences(
    docs: DataFrame,
    capacity: int = CAPACITY,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    tokenized = split_into_pieces(docs, capacity, eos_id, tokenizer_path, with_ids=True)
    pieces = checkpoint(tokenized.withColumn("number", monotonically_increasing_id()))
    plan = pack_pieces(pieces.drop("ids"), capacity).select(
        "number", "sequence_id", "offset"
    )
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = pieces.join(plan, "number").groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id",
        "flatten(parts.ids) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def split_into_pieces(
    docs: DataFrame,
    capacity: int = CAPACITY,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split it into pieces of ``capacity`` tokens; the first may be shorter.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``, plus ``ids`` if ``with_ids`` is set. A null
    or empty text produces a single one-token piece. Duplicate rows produce duplicate pieces.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids, offsets = get_encoder(tokenizer).encode(batch["text"]).ended_by(eos_id)
            n_extra_pieces, remainders = np.divmod(np.diff(offsets) - 1, capacity)
            rows = np.repeat(np.arange(batch.num_rows), n_extra_pieces + 1)
            piece_idx = concat_ranges(
                np.zeros_like(n_extra_pieces), n_extra_pieces + 1
            ).astype(np.int32)
            lengths = np.where(piece_idx == 0, remainders[rows] + 1, capacity)
            bounds = lengths_to_offsets(lengths)
            columns = (
                batch["doc_id"].take(rows),
                piece_idx,
                bounds[:-1] - offsets[rows],
                lengths,
                compute_checksums(ids, bounds),
            )
            pieces = pa.record_batch(dict(zip(_PIECE_COLUMNS, columns)))
            yield (
                pieces.append_column("ids", list_array(bounds, ids.astype(np.int32)))
                if with_ids
                else pieces
            )

    return select_texts(docs).mapInArrow(
        tokenize_and_split,
        f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row. Every ``length`` must be between 1 and ``capacity``.

    Sequences are numbered from 0 and filled contiguously. Ties are broken by the other columns, so the result does not
    depend on the partitioning.
    """
    pending = pieces.select(
        col("length").cast("long").alias("size"), struct("*").alias("piece")
    )
    state = checkpoint(pending.withColumn("sequence_id", lit(None).cast("long")))
    placements = [state.limit(0).withColumn("offset", lit(0).cast("long"))]
    n_sequences = 0
    while True:
        state = _range_sort(state)
        runs = _collect_runs(state)
        if all(run.is_gap for run in runs):
            break
        if not all(run.size and 0 < run.size <= capacity for run in runs):
            raise ValueError(f"Every length must lie between 1 and {capacity}.")
        _propagate_stack_heights(runs)
        n_sequences = _open_sequences(runs, capacity, n_sequences)
        ranked = _with_stack_heights(state, runs)
        placements.append(checkpoint(_place_pieces(ranked, capacity)))
        pending_sizes = [
            run.size for run in runs if run.unmatched and not run.per_sequence
        ]
        if not pending_sizes:
            break
        state = _next_state(ranked, placements[-1]).filter(
            col("size") >= min(pending_sizes)
        )
    return reduce(
        DataFrame.unionByName,
        (df.select("piece.*", "sequence_id", "offset") for df in placements),
    )


@dataclass
class _Run:
    """All gaps, or all pieces, of one size in one range partition.

    There are at most ``2 * capacity`` more runs than partitions.
    """

    range_id: int
    size: int
    is_gap: bool
    first_position: int
    n_rows: int
    height: int = 0  # Stack height before this run
    excursion: int = 0  # Number of times the stack has been empty so far
    lowest_later: int = 0  # Minimum stack height after this run
    slots: int = 0  # Number of pushes per gap
    unmatched: int = 0  # Number of pieces left once the stack is empty
    per_sequence: int = 0  # Unmatched pieces per new sequence; 0 if deferred
    first_seat: int = (
        0  # First unmatched piece's sequence id * per_sequence + its index in that sequence
    )


def _range_sort(state: DataFrame) -> DataFrame:
    """Range-partition and sort by descending size. The key includes ids to spread skewed sizes across partitions."""
    sort_keys = (desc("size"), desc_nulls_last("sequence_id"), "piece")
    sorted_state = state.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    is_gap = col("sequence_id").isNotNull()
    columns = {
        "is_gap": is_gap,
        "range_id": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    return checkpoint(sorted_state.withColumns(columns))


def _collect_runs(state: DataFrame) -> list[_Run]:
    run_stats = state.groupBy("range_id", "size", "is_gap").agg(
        F.min("position"), count("*")
    )
    return sorted(
        (_Run(*row) for row in run_stats.collect()), key=lambda run: run.first_position
    )


def _propagate_stack_heights(runs: list[_Run]) -> None:
    """Propagate the stack height across runs in place. A gap is pushed once per piece it is guaranteed to fit."""
    max_piece_size = max(run.size for run in runs if not run.is_gap)
    height = excursion = 0
    for run in runs:
        excursion += height == 0
        run.height, run.excursion = height, excursion
        if run.is_gap:
            run.slots = max(1, run.size // max_piece_size)
            height += run.slots * run.n_rows
        else:
            run.unmatched = max(0, run.n_rows - height)
            height = max(0, height - run.n_rows)
    for run in reversed(runs):
        run.lowest_later = height
        height = min(height, run.height)


def _open_sequences(runs: list[_Run], capacity: int, n_sequences: int) -> int:
    """Assign the longest unmatched pieces to new sequences, as many as fit in each. Return the new sequence count."""
    min_per_sequence = min(capacity // run.size for run in runs if not run.is_gap)
    n_assigned: Counter[int] = Counter()
    first_sequence_ids = {}
    for run in runs:
        per_sequence = capacity // run.size
        if run.unmatched and per_sequence <= OPENING_BAND * min_per_sequence:
            first_id = first_sequence_ids.setdefault(per_sequence, n_sequences)
            run.per_sequence, run.first_seat = (
                per_sequence,
                first_id * per_sequence + n_assigned[per_sequence],
            )
            n_assigned[per_sequence] += run.unmatched
            n_sequences = (
                first_id + (n_assigned[per_sequence] + per_sequence - 1) // per_sequence
            )
    return n_sequences


def _with_stack_heights(state: DataFrame, runs: list[_Run]) -> DataFrame:
    """Add each row's ``rank`` within its run and the stack heights, ``low`` to ``high``, at which it is matched."""
    runs_df = state.sparkSession.createDataFrame(
        pa.Table.from_pylist([asdict(run) for run in runs])
    )
    joined = state.join(broadcast(runs_df), ["range_id", "size", "is_gap"])
    return joined.withColumn("rank", expr("position - first_position")).selectExpr(
        "*",
        "if(is_gap, greatest(height + rank * slots, lowest_later) + 1, greatest(height - rank, 1)) AS low",
        "if(is_gap, height + (rank + 1) * slots, height - rank) AS high",
    )


def _place_pieces(ranked: DataFrame, capacity: int) -> DataFrame:
    """Return the pieces placed in this superstep. The last piece in each sequence records the remaining ``gap``."""
    # Matches never span an empty stack. At each height, pushes and pops alternate, with at most one of each per size.
    level_window = Window.partitionBy("excursion", "level").orderBy("position")
    stack_ops = ranked.filter("low <= high").withColumn(
        "level", explode(sequence("low", "high"))
    )
    gap_columns = {
        "sequence_id": lag("sequence_id").over(level_window),
        "used": capacity - lag("size").over(level_window),
    }
    matched = stack_ops.withColumns(gap_columns).filter("NOT is_gap")
    new_sequence_columns = {
        "sequence_id": expr("(first_seat + rank - height) DIV per_sequence"),
        "used": lit(0),
    }
    new_sequence_pieces = ranked.filter("low > high AND per_sequence > 0").withColumns(
        new_sequence_columns
    )

    sequence_window = Window.partitionBy("sequence_id").orderBy("position")
    end = col("used") + F.sum("size").over(sequence_window)
    gap = when(lead("size").over(sequence_window).isNull(), capacity - end)
    placed = matched.drop("level").unionByName(new_sequence_pieces)
    return placed.select(
        "piece", "sequence_id", (end - col("size")).alias("offset"), gap.alias("gap")
    )


def _next_state(ranked: DataFrame, placed: DataFrame) -> DataFrame:
    unmatched = ranked.filter("low > high AND per_sequence = 0").select(
        "size", "piece", "sequence_id"
    )
    return unmatched.unionByName(
        placed.selectExpr("gap AS size", "sequence_id"), allowMissingColumns=True
    )


pickle_modules_by_value(__name__)
