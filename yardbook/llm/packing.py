"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from yardbook.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    iter_chunks,
    iter_runs,
)
from yardbook.llm.documents import doc_id, sanitize_text
from yardbook.llm.tokens import ID_TYPE, BroadcastTokenizer
from yardbook.session import n_tasks

WINDOW = 2048
DOCS_PER_SHARD = 8192
TEXT_BYTES_PER_SHARD = 64 << 20

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class BestFitPacker:
    """Best-fit bin packer that indexes open windows by remaining capacity in a segment tree.

    Leaf c stores c if any window has exactly c free slots, and each internal node stores its subtree's maximum.
    The best fit is the leftmost leaf with enough capacity, found in a single descent from the root.
    """

    def __init__(self, window: int):
        self._window = window
        self._n_leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._n_leaves)
        self._windows_with: dict[int, list[int]] = {}
        self._n_windows = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting window, or a new one if none fits. Return (window index, offset)."""
        if self._tree[1] >= length:
            capacity = self._tightest(length)
            window_idx = self._windows_with[capacity].pop()
            self._refresh(capacity)
        else:
            capacity = self._window
            window_idx = self._n_windows
            self._n_windows += 1
        if capacity > length:
            self._windows_with.setdefault(capacity - length, []).append(window_idx)
            self._refresh(capacity - length)
        return window_idx, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._n_leaves

    def _refresh(self, capacity: int) -> None:
        node = self._n_leaves + capacity
        self._tree[node] = capacity if self._windows_with[capacity] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def pack_documents(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    end_id: int,
    window: int = WINDOW,
    docs_per_shard: int = DOCS_PER_SHARD,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and pack the results into sequences of at most `window` tokens.

    Only documents longer than a window are split, into full windows plus a remainder. Pieces are hashed into
    shards of up to roughly `docs_per_shard` documents and 64 MB of text, and each shard is packed longest first.
    Each task streams its shards from Spark's sort and holds only the open windows' capacities in memory.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens`, `ids` (little-endian uint32), `sequence_id` (unique but not consecutive) and
    `offset` in the sequence. Null or empty text produces only `end_id`. Rows with null or duplicate
    ids are packed normally, and pieces of equal length are ordered by `doc_id`. Other columns are
    ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window holds at least one id")
    dtype = tokenizer.narrow_type(end_id)
    n_docs, n_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    n_shards = max(
        1, ceil(n_docs / docs_per_shard), ceil((n_bytes or 0) / TEXT_BYTES_PER_SHARD)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                ids, bounds = tokenizer.encoder().encode(batch["text"][chunk], end_id)
                yield _split_into_pieces(
                    batch["doc_id"][chunk], ids.astype(dtype), bounds, window
                )

    def pack_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = packer = None
        for batch in batches:
            for chunk in iter_chunks(batch["ids"]):
                pieces, placements = batch[chunk], []
                shards = pieces["shard"].to_numpy().astype(np.int64)
                for run in iter_runs(shards):
                    if shards[run.start] != current_shard:
                        current_shard = shards[run.start]
                        packer = BestFitPacker(window)
                    placements.extend(
                        map(packer.place, pieces["length"][run].to_pylist())
                    )
                window_indices, offsets = np.array(placements).T
                data, bounds = flatten_bytes(pieces["ids"])
                yield (
                    pieces.drop_columns(["ids", "shard"])
                    .append_column(
                        "ids",
                        to_binary_array(
                            data.view(dtype).astype(ID_TYPE), bounds // dtype.itemsize
                        ),
                    )
                    .append_column(
                        "sequence_id", pa.array(shards << 32 | window_indices)
                    )
                    .append_column("offset", pa.array(offsets))
                )

    return (
        docs.select(doc_id(), sanitize_text().alias("text"))
        .mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
        .withColumn(
            "shard", pmod(xxhash64("doc_id", "start", "ids"), lit(n_shards)).cast("int")
        )
        .repartitionById(n_tasks(docs.sparkSession), "shard")
        .sortWithinPartitions("shard", desc("length"), "doc_id", "start", "ids")
        .mapInArrow(pack_pieces, f"{_PIECE_SCHEMA}, sequence_id long, offset long")
    )


def assemble_sequences(
    pieces: DataFrame,
    pad_id: int,
    window: int = WINDOW,
    pad_powers_of_two: bool = False,
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into training sequences.

    Returns `sequence_id`, the ordered `doc_ids` and `lengths` of its pieces, `n_tokens`, and `ids`
    padded to `window` with `pad_id`. Sequences with a power-of-two length already batch efficiently,
    so they are padded only if `pad_powers_of_two` is set.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    size = when((bit_count("n_tokens") > 1) | lit(pad_powers_of_two), window).otherwise(
        col("n_tokens")
    )
    padded_ids = rpad(
        ids,
        (size * ID_TYPE.itemsize).cast("int"),
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        "n_tokens",
        padded_ids.alias("ids"),
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, window: int
) -> pa.RecordBatch:
    doc_tokens = np.diff(bounds)
    n_pieces = -(-doc_tokens // window)
    doc_indices = np.repeat(np.arange(len(doc_tokens)), n_pieces)
    start = (
        np.arange(len(doc_indices)) - lengths_to_offsets(n_pieces)[doc_indices]
    ) * window
    length = np.minimum(window, doc_tokens[doc_indices] - start)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_array(ids, lengths_to_offsets(length)),
        }
    )
