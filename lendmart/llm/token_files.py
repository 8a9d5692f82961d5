"""Write a tokenized corpus compressed to near its entropy, and read it back in parallel.

A token store is a directory with two tables. ``frequencies`` is the token frequency table, computed over the whole
corpus and shared by all blocks. ``blocks`` holds independent ``rans`` blocks of whole documents in ascending ``doc_id``
order, each with its corpus offset and a document index; its shards are named after their first token offset. Parquet is
only the container, used so that Spark commits each file exactly once despite task retries, on any file system.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    broadcast,
    col,
    inline,
    spark_partition_id,
    xxhash64,
)

from lendmart.llm.batches import list_array, lengths_to_offsets, slice_text_batches
from lendmart.llm.corpus import select_texts
from lendmart.llm.rans import RansCoder, quantize
from lendmart.llm.tokenizer import compute_checksums, get_encoder, broadcast_tokenizer
from lendmart.shipping import pickle_modules_by_value
from lendmart.sources.storage import get_shared_dir, work_folder

BLOCK_TOKENS = 1 << 20

_INDEX_SCHEMA = "n_tokens long, doc_ids array<long>, lengths array<long>"
_RAW_BLOCKS_SCHEMA = f"range_id int, range_offset long, {_INDEX_SCHEMA}, ids binary, used_ids array<long>, counts array<long>"
_BLOCKS_SCHEMA = f"first_token long, {_INDEX_SCHEMA}, payload binary"
_FREQUENCIES_SCHEMA = "id long, frequency long"
# Rows are megabytes each, so the Parquet writer must check its buffer size after every row.
_LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 32 << 20,
    "parquet.enable.dictionary": False,
}


def write_token_store(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize every row, append ``end_id``, and write a new store at ``path``. Fails if the store already exists.

    A null or empty text is stored as just ``end_id``. Null ids sort first, and ties on id are broken by text hash.
    A document longer than ``block_tokens`` gets its own block. Duplicate rows are kept, other columns are
    ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    with work_folder(spark, get_shared_dir(spark), "plain_ids") as staging_dir:
        tokenized = _build_raw_blocks(docs, end_id, tokenizer_path, block_tokens)
        tokenized.write.options(**_LARGE_ROW_OPTIONS).parquet(
            staging_dir, compression="zstd"
        )
        raw_blocks = spark.read.schema(_RAW_BLOCKS_SCHEMA).parquet(staging_dir)
        frequencies = _aggregate_frequencies(raw_blocks)
        table = pa.table({"id": np.arange(len(frequencies)), "frequency": frequencies})
        spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/frequencies")
        blocks = _encode_blocks(_with_token_offsets(raw_blocks), frequencies)
        indexed = blocks.withColumns(
            {"min_doc_id": array_min("doc_ids"), "max_doc_id": array_max("doc_ids")}
        )
        writer = indexed.sortWithinPartitions("shard", "first_token").write.options(
            **_LARGE_ROW_OPTIONS
        )
        writer.parquet(f"{path}/blocks", partitionBy="shard", compression="none")


def read_token_store(
    spark: SparkSession,
    path: str,
    between: tuple[int, int] | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (corpus offset), ``n_tokens``, ``ids_crc32`` and ``ids``.

    If ``between`` is set, only documents with ids in that inclusive range are decoded. A corrupt block fails the read.
    """
    table = (
        spark.read.schema(_FREQUENCIES_SCHEMA)
        .parquet(f"{path}/frequencies")
        .toArrow()
        .sort_by("id")
    )
    frequencies = spark.sparkContext.broadcast(table["frequency"].to_numpy())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies.value)
        for block in _iter_rows(batches):
            doc_ids = block["doc_ids"].values
            offsets = lengths_to_offsets(block["lengths"].values.to_numpy())
            if between:
                non_null_ids = doc_ids.drop_null().to_numpy()
                start = doc_ids.null_count + np.searchsorted(non_null_ids, between[0])
                end = max(
                    start,
                    doc_ids.null_count
                    + np.searchsorted(non_null_ids, between[1], "right"),
                )
                doc_ids = doc_ids[start:end]
                offsets = offsets[start : end + 1]
            ids = coder.decode(
                block["payload"].as_py(), int(offsets[0]), int(offsets[-1])
            )
            columns = {
                "doc_id": doc_ids,
                "start": block["first_token"].as_py() + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": compute_checksums(ids, offsets - offsets[0]),
            }
            if with_ids:
                columns["ids"] = list_array(offsets - offsets[0], ids.astype(np.int32))
            yield pa.record_batch(columns)

    blocks = spark.read.schema(
        f"{_BLOCKS_SCHEMA}, min_doc_id long, max_doc_id long"
    ).parquet(f"{path}/blocks")
    if between:
        blocks = blocks.filter(
            (col("max_doc_id") >= between[0]) & (col("min_doc_id") <= between[1])
        )
    output_schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    projected = blocks.select("first_token", "doc_ids", "lengths", "payload")
    return projected.mapInArrow(
        decode, f"{output_schema}, ids array<int>" if with_ids else output_schema
    )


def _build_raw_blocks(
    docs: DataFrame, end_id: int, tokenizer_path: str | None, block_tokens: int
) -> DataFrame:
    """Range-partition and sort the documents, then tokenize each partition into blocks with counts per token id."""
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered_tokens, offset = [], 0, 0
        for batch in slice_text_batches(batches):
            range_id = batch["range_id"][0].as_py()
            ids, doc_offsets = (
                get_encoder(tokenizer).encode(batch["text"]).ended_by(end_id)
            )
            for doc_id, doc_tokens in zip(
                batch["doc_id"].to_pylist(), np.split(ids, doc_offsets[1:-1])
            ):
                if buffer and n_buffered_tokens + len(doc_tokens) > block_tokens:
                    yield _build_raw_block(range_id, offset, buffer)
                    buffer, n_buffered_tokens, offset = (
                        [],
                        0,
                        offset + n_buffered_tokens,
                    )
                buffer.append((doc_id, doc_tokens))
                n_buffered_tokens += len(doc_tokens)
        if buffer:
            yield _build_raw_block(range_id, offset, buffer)

    sort_keys = ("doc_id", xxhash64("text"))
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return sorted_docs.withColumn("range_id", spark_partition_id()).mapInArrow(
        tokenize, _RAW_BLOCKS_SCHEMA
    )


def _build_raw_block(
    range_id: int, range_offset: int, documents: list[tuple[int | None, np.ndarray]]
) -> pa.RecordBatch:
    doc_ids, token_arrays = zip(*documents)
    ids = np.concatenate(token_arrays)
    counts = np.bincount(ids)
    return pa.record_batch(
        {
            "range_id": pa.array([range_id], pa.int32()),
            "range_offset": [range_offset],
            "n_tokens": [len(ids)],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": [list(map(len, token_arrays))],
            "ids": [ids.astype("<u2" if len(counts) <= 1 << 16 else "<u4").tobytes()],
            "used_ids": [np.flatnonzero(counts)],
            "counts": [counts[counts > 0]],
        }
    )


def _aggregate_frequencies(raw_blocks: DataFrame) -> np.ndarray:
    """Sum token counts across blocks and quantize them. The collected result is bounded by the vocabulary size."""
    token_counts = raw_blocks.select(inline(arrays_zip("used_ids", "counts")))
    totals = (
        token_counts.groupBy("used_ids").agg(F.sum("counts").alias("counts")).toArrow()
    )
    if not totals.num_rows:
        return np.zeros(0, np.int64)
    return quantize(
        np.bincount(totals["used_ids"].to_numpy(), totals["counts"].to_numpy())
    )


def _with_token_offsets(raw_blocks: DataFrame) -> DataFrame:
    """Add each block's global token offset, using a prefix sum of the token totals per range."""
    totals = sorted(raw_blocks.groupBy("range_id").agg(F.sum("n_tokens")).collect())
    starts = list(accumulate((total for _, total in totals), initial=0))
    columns = {
        "range_id": [range_id for range_id, _ in totals],
        "range_start": starts[:-1],
    }
    table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
    joined = raw_blocks.join(
        broadcast(raw_blocks.sparkSession.createDataFrame(table)), "range_id"
    )
    return joined.selectExpr(
        "range_start + range_offset AS first_token",
        "n_tokens",
        "doc_ids",
        "lengths",
        "ids",
    )


def _encode_blocks(raw_blocks: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """Encode the blocks with rANS. Contiguous blocks within a task are assigned to the same ``shard``."""
    frequencies_broadcast = raw_blocks.sparkSession.sparkContext.broadcast(frequencies)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies_broadcast.value)
        shard = None
        prev_end = None
        for block in _iter_rows(batches):
            start = block["first_token"].as_py()
            n_tokens = block["n_tokens"].as_py()
            id_bytes = block.pop("ids").as_py()
            shard = shard if start == prev_end else f"{start:018d}"
            prev_end = start + n_tokens
            payload = coder.encode(
                np.frombuffer(id_bytes, f"<u{len(id_bytes) // n_tokens}")
            )
            passthrough_columns = {
                name: pa.repeat(value, 1) for name, value in block.items()
            }
            yield pa.record_batch(
                passthrough_columns | {"payload": [payload], "shard": [shard]}
            )

    return raw_blocks.mapInArrow(encode, f"{_BLOCKS_SCHEMA}, shard string")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for values in zip(*batch.columns):
            yield dict(zip(batch.schema.names, values))


pickle_modules_by_value(__name__)
