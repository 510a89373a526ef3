"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Use small Arrow batches and disable partition coalescing so small inputs cross batch and partition boundaries.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Column names the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "ids start length shard range count leaf variant content lead checksum kept keep_id text_hash fingerprint group "
    "doc position target spans n_words score ratio rank row layout turns _rank __rank _computed _lane a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, n_words: int, letters: str = "etaoinshrdlu") -> str:
    """Generate multiline text from random syllables, with a few high-frequency words."""
    rng = random.Random(seed)
    syllables = [a + b for a in letters[::2] for b in letters[1::2]]
    words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3])))
        for _ in range(n_words)
    )
    return "".join(word + rng.choice([" "] * 11 + [".\n"]) for word in words).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    " one  two\tthree\n\n",
    "It's  they're 'll 12345 a'sb   x  \n y\x1c z\x85 w\x00",
    "Ünïcödé é ́ ΣΊΣΥΦΟΣ İ 日本語のテキスト 😀👩‍👩‍👧 �",
    "before<|endoftext|>after  <|endoftext|> <|startoftext|> <|endoftext| <|ENDOFTEXT|>",
    "a" * 40_001,
    "ab " * 9_000,
    generate_prose(0, 30_000),
]

# Extreme, null and duplicate IDs, with both identical and distinct texts.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 1),
    (-(2**63), generate_prose(1, 60)),
    (2**63 - 2, generate_prose(1, 60)),
    (None, generate_prose(1, 60)),
    (None, None),
    (50, generate_prose(2, 60)),
    (50, generate_prose(2, 60)),
    (51, generate_prose(3, 60)),
    (51, generate_prose(4, 60)),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    """Create a two-partition documents DataFrame with extra columns that collide with the operators' internal names."""
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).coalesce(2)
    return docs.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def unpack_token_ids(binary: bytes) -> list[int]:
    return np.frombuffer(binary, "<u4").tolist()
