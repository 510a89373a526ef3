"""Near-duplicate detection using SimHash fingerprints and Gray-order indexes.

Spark sorts the distinct fingerprints by Gray rank and splits them into pages of bounded size. Each
page is a subtree of the index: its mask and pattern determine which other pages it must be compared
with. Tasks search one page pair at a time, so a large cluster of similar fingerprints is distributed
across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from yardbook.llm.batches import iter_runs
from yardbook.llm.documents import (
    doc_id,
    doc_id_sort_key,
    filter_kept_documents,
    text_hash,
    sanitize_text,
    with_computed_columns,
)
from yardbook.llm.gray_index import GrayIndex, Rotation
from yardbook.operators.graph import connected_components
from yardbook.operators.skew import salted_join
from yardbook.scratch import materialize
from yardbook.session import n_tasks

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
PAGE_SIZE = 1 << 15
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 16
_PAGE_SCHEMA = "page long, rotation long, ends array<long>, mask long, pattern long, members binary"


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash from the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts.
    A text with fewer than `shingle_words` words forms one shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, n, None) for n in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLE_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a `fingerprint` column with each text's `simhash`, or 0 for null text."""

    def compute_fingerprints(texts: pa.Array) -> Iterator[tuple[int]]:
        return ((simhash(text.as_py(), shingle_words),) for text in texts)

    return with_computed_columns(
        docs, compute_fingerprints, "fingerprint long", sanitize_text().cast("binary")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per document: `doc_id`, `fingerprint`, `component_id` (the smallest id in its
    component), `kept` (whether it is that canonical document) and `text_hash`.

    Null texts and texts with no words have fingerprint 0 and are matched normally. Null ids sort last.
    Sharing an id does not link documents, and duplicate rows get the same result. Other columns are
    ignored. Empty input produces empty output.
    """
    fingerprinted = with_fingerprints(
        docs.select(doc_id(), "text", text_hash().alias("text_hash")), shingle_words
    )
    fingerprints = materialize(fingerprinted.drop("text"))
    groups = group_fingerprints(fingerprints, max_distance)
    members = salted_join(fingerprints, groups, ["fingerprint"], "doc_id")
    members = materialize(members.withColumn("group", coalesce("group", "fingerprint")))

    sort_key = struct(doc_id_sort_key().alias("rank"), "text_hash")
    canonical_docs = members.groupBy("group").agg(
        F.min("doc_id").alias("component_id"), F.min(sort_key).alias("leader")
    )
    return salted_join(members, canonical_docs, ["group"], "doc_id").select(
        "doc_id",
        "fingerprint",
        "component_id",
        (sort_key == col("leader")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` group, with all columns unchanged."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Map each `fingerprint` with a near match to its `group`, the smallest fingerprint in its connected component."""
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    rotations = [
        Rotation(max_distance, rotation_id) for rotation_id in range(max_distance + 1)
    ]
    pages = materialize(
        _build_pages(
            fingerprints.select("fingerprint").distinct(), rotations, page_size
        )
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_struct_array():
                rotation = rotations[pair["rotation"].as_py()]
                index = GrayIndex(np.frombuffer(pair["members"].as_py(), np.uint64))
                queries = (
                    np.frombuffer(pair["queries"].as_py(), np.uint64)
                    if pair["queries"].is_valid
                    else None
                )
                a, b = (
                    rotation.undo(endpoints).view(np.int64)
                    for endpoints in index.spanning_links(rotation, queries)
                )
                yield pa.record_batch({"a": a, "b": b})

    index_pages = pages.select("page", "rotation", "members")
    query_pages = pages.select(
        col("page").alias("other_page"), col("members").alias("queries")
    )
    cross_page_pairs = (
        _find_candidate_page_pairs(pages, rotations)
        .join(index_pages, "page")
        .join(query_pages, "other_page")
    )
    pairs = cross_page_pairs.unionByName(index_pages, allowMissingColumns=True)
    edges = pairs.repartition(
        n_tasks(fingerprints.sparkSession), "page", "other_page"
    ).mapInArrow(find_edges, "a long, b long")
    return connected_components(edges).select(
        col("node").alias("fingerprint"), col("component").alias("group")
    )


def _build_pages(
    fingerprints: DataFrame, rotations: list[Rotation], page_size: int
) -> DataFrame:
    """Sort each rotation of the fingerprints in Gray order and split it into pages.

    `ends` holds the leading blocks of a page's first and last members, the only blocks it can share
    with another page. `mask` and `pattern` describe the bits common to all members.
    """

    def paginate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page_id, (rotation_id, members) in enumerate(
            _rebatch_fingerprints(batches, page_size),
            TaskContext.get().partitionId() << 32,
        ):
            all_set = np.bitwise_and.reduce(members)
            any_set = np.bitwise_or.reduce(members)
            yield pa.record_batch(
                {
                    "page": [page_id],
                    "rotation": [rotation_id],
                    "ends": [
                        np.unique(
                            members[[0, -1]] >> (64 - rotations[rotation_id].width(1))
                        )
                    ],
                    "mask": [~(all_set ^ any_set)],
                    "pattern": [all_set],
                    "members": [members.tobytes()],
                }
            )

    rotated = array(
        *(_rotate_left(col("fingerprint"), rotation.shift) for rotation in rotations)
    )
    ranked = fingerprints.select(
        posexplode(rotated).alias("rotation", "bits")
    ).withColumn("rank", col("bits"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    sort_keys = ["rotation", col("rank").bitwiseXOR(lit(-(2**63)))]
    sorted_fingerprints = ranked.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_fingerprints.select("rotation", "bits").mapInArrow(
        paginate, _PAGE_SCHEMA
    )


def _find_candidate_page_pairs(
    pages: DataFrame, rotations: list[Rotation]
) -> DataFrame:
    """Return page pairs that share a leading block and whose common bits do not rule out a match."""
    left = pages.select(
        "rotation", explode("ends").alias("block"), "page", "mask", "pattern"
    )
    right = left.withColumnsRenamed(
        {name: f"other_{name}" for name in ("page", "mask", "pattern")}
    )
    differing_bits = expr("(pattern ^ other_pattern) & mask & other_mask")
    pairs = left.join(right, ["rotation", "block"]).filter(
        col("page") < col("other_page")
    )
    for max_prefix_distance in range(1, len(rotations)):
        prefix_width = min(
            rotation.width(max_prefix_distance + 1) for rotation in rotations
        )
        pairs = pairs.filter(
            bit_count(shiftrightunsigned(differing_bits, 64 - prefix_width))
            <= max_prefix_distance
        )
    return pairs.select("page", "other_page")


def _rotate_left(bits: Column, shift: int) -> Column:
    return shiftleft(bits, shift).bitwiseOR(shiftrightunsigned(bits, -shift % 64))


def _rebatch_fingerprints(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield batches of up to `page_size` consecutive fingerprints from one rotation, each with its rotation id."""
    rotation_id, buffer = 0, np.zeros(0, np.int64)
    for batch in batches:
        rotation_ids = batch["rotation"].to_numpy()
        bits = batch["bits"].to_numpy()
        for run in iter_runs(rotation_ids):
            if len(buffer) and rotation_ids[run.start] != rotation_id:
                yield rotation_id, buffer
                buffer = buffer[:0]
            rotation_id = int(rotation_ids[run.start])
            buffer = np.concatenate([buffer, bits[run]])
            while len(buffer) > page_size:
                yield rotation_id, buffer[:page_size]
                buffer = buffer[page_size:]
    if len(buffer):
        yield rotation_id, buffer
