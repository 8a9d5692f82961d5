"""Sample documents for tests. All content is synthetic, including every address, number and key."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row",
    "row_key",
    "known",
    "discovered",
    "signals",
    "kept",
    "fingerprint",
    "copy",
    "digest",
    "words",
    "phrase",
    "size",
    "length",
    "piece",
    "tree",
    "edits",
    "score",
    "toxic",
    "item_id",
    "range_id",
    "_stripe",
    "a.b",
)


def generate_text(n_words: int, seed: int) -> str:
    """Generate sentences from random syllables."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(words))


EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c "),
    (-4, "one"),
    (
        -5,
        "ÄÖ İß \U0001f600 \ufeff no break  space <|endoftext|> 漢字。\x00 it's  a\n\n b  ",
    ),
    (
        -6,
        "\U0001f600\U0001f600 ann@example.org 10.0.0.1 +1 (202) 555-0143 4111 1111 1111 1111, Token: 'abcdef1'",
    ),
    (-7, f"{generate_text(30_000, 1)} last@example.org {'ab12' * 8}"),
    (-8, "7" * 30_000 + " " + "z" * 30_000 + "@"),
    (-9, "a b c a b c d\nline\nline\n \n \nline\r\nx x x x"),
    (-10, generate_text(80, 2) + " twice@example.org"),
    (-10, generate_text(80, 2) + " twice@example.org"),
    (-10, generate_text(90, 3)),
    (None, generate_text(70, 4) + " nobody@example.org"),
    (None, None),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame with a null ``lang`` and the extra columns in ``CLASHING_COLUMNS``."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for _, text in rows], pa.int64()
        ),
    }
    return spark.createDataFrame(
        pa.table(
            columns | {name: pa.repeat(name, len(rows)) for name in CLASHING_COLUMNS}
        )
    )


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents_df(spark, enumerate(texts))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row, optionally selecting only ``columns``."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())
