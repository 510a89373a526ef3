from __future__ import annotations

import os
from collections.abc import Callable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from yardbook.definitions import load_definition
from yardbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from yardbook.llm.tokens import TOKENIZER_DIR_ENV_VAR, BroadcastTokenizer


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def defined_result(sample_dir) -> Callable[[str], pa.Table]:
    """Return a function that runs a named reference SQL query against the sample documents."""
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(f"{sample_dir}/documents.parquet"))
    return lambda name: connection.sql(load_definition(name)).to_arrow_table()


@pytest.fixture(scope="session")
def library() -> dict[str, Tokenizer]:
    tokenizer_dir = os.environ[TOKENIZER_DIR_ENV_VAR]
    return {
        name: Tokenizer.from_file(f"{tokenizer_dir}/{name}")
        for name in (BYTE_TOKENIZER, WORD_TOKENIZER)
    }


@pytest.fixture(scope="session")
def true_ids(library) -> Callable[[str, str | None], list[int]]:
    return (
        lambda name, text: library[name]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@pytest.fixture(scope="session")
def shared(spark) -> dict[str, BroadcastTokenizer]:
    return {
        name: BroadcastTokenizer(spark, name)
        for name in (BYTE_TOKENIZER, WORD_TOKENIZER)
    }
