import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from lendmart.llm.tokenizer import DEFAULT_FILE
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.support import read_rows


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@pytest.fixture(scope="session")
def encode(tokenizer_file):
    """Return a reference encoder that gets the token IDs for a full text directly from ``tokenizers``."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def corpus(tiny_dir) -> list[tuple[int | None, str | None]]:
    """Return the smallest dataset's documents plus the edge cases as (doc_id, text) tuples."""
    return [
        (row["doc_id"], row["text"]) for row in read_rows(tiny_dir, "documents")
    ] + EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def corpus_dir(spark, corpus, tiny_dir, tmp_path_factory) -> str:
    """Create a data directory containing the test corpus."""
    data_dir = tmp_path_factory.mktemp("corpus")
    make_documents_df(spark, corpus).repartition(3).write.parquet(
        str(data_dir / "documents.parquet")
    )
    for table in ("benchmark", "labels"):
        (data_dir / f"{table}.parquet").symlink_to(f"{tiny_dir}/{table}.parquet")
    return str(data_dir)
