"""Byte-level BPE encoding and decoding. Long texts are encoded in parallel across tasks.

A long text is recursively split in half, ignoring word boundaries, and the leaves are encoded
independently. They are then merged bottom-up: a window around each boundary is re-encoded and doubled
until it shares a token with each half, and the three encodings are spliced at those tokens.

The result is identical to encoding the whole text at once. Pre-tokenization splits depend only on a
few nearby characters, so all three encodings agree on them except near their own edges. Between splits,
a token sequence is the BPE encoding of its bytes if and only if every adjacent pair is, and splicing
introduces no new adjacent pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, octet_length, sequence

from yardbook.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    iter_chunks,
    iter_runs,
)
from yardbook.llm.documents import (
    doc_id,
    text_hash,
    sanitize_text,
    with_computed_columns,
)
from yardbook.llm.tokens import ID_TYPE, Encoder, BroadcastTokenizer

LEAF_BYTES = 1 << 14

# Maximum context on either side that can affect a pre-tokenization split, excluding added tokens.
_SPLIT_CONTEXT_BYTES = 32
_DECODE_BATCH_SIZE = 1 << 21


def encode_documents(
    docs_df: DataFrame,
    tokenizer: BroadcastTokenizer,
    leaf_bytes: int = LEAF_BYTES,
    decoded: bool = False,
) -> DataFrame:
    """Return the `doc_id` and token `ids` of each document, and optionally the text `decoded` from those ids.

    Only texts longer than `leaf_bytes` are shuffled; the rest are encoded in their input partition. Null
    or empty text produces an empty array. Each input row produces one output row, even if its id is null
    or duplicated. Other columns are ignored, and empty input produces an empty result.
    """
    _require_byte_level(tokenizer)
    if leaf_bytes < 8:
        raise ValueError("a leaf must have room for two characters of four bytes")
    compact_dtype = tokenizer.narrow_type(0)
    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")

    def build_output_batch(
        doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        columns = {
            "doc_id": doc_ids,
            "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view("<i4")),
        }
        if decoded:
            columns["decoded"] = pa.array(
                _decode(tokenizer.encoder(), ids, offsets), pa.string()
            )
        return pa.record_batch(columns)

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                yield build_output_batch(
                    batch["doc_id"][chunk],
                    *tokenizer.encoder().encode(batch["text"][chunk]),
                )

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                ids, offsets = tokenizer.encoder().encode(batch["text"][chunk])
                yield batch[chunk].drop_columns("text").append_column(
                    "ids", to_binary_array(ids.astype(compact_dtype), offsets)
                )

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        leaf_encodings = [
            np.frombuffer(ids, compact_dtype)
            for ids in leaves.sort_by("leaf")["ids"].to_pylist()
        ]
        ids = merge_leaf_encodings(tokenizer.encoder(), leaf_encodings)
        batch = build_output_batch(
            leaves["doc_id"].combine_chunks()[:1], ids, np.array([0, len(ids)])
        )
        return pa.Table.from_batches([batch]).append_column(
            "count", leaves["count"][:1]
        )

    texts_df = docs_df.select(doc_id(), sanitize_text().alias("text"))
    is_long = octet_length("text") > leaf_bytes
    long_texts_df = texts_df.filter(is_long).select(
        "doc_id", text_hash().alias("variant"), col("text").cast("binary")
    )
    # The groupBy distributes leaves across tasks and deduplicates them, so duplicate rows are encoded only once.
    leaves_df = (
        _split_into_leaves(long_texts_df, leaf_bytes)
        .groupBy("doc_id", "variant", "leaf", "text")
        .count()
    )
    merged_df = (
        leaves_df.mapInArrow(
            encode_leaves,
            "doc_id long, variant long, leaf long, count long, ids binary",
        )
        .groupBy("doc_id", "variant")
        .applyInArrow(merge_leaves, f"{schema}, count long")
    )
    with_duplicates_df = merged_df.withColumn(
        "count", explode(sequence(lit(1), "count"))
    ).drop("count")
    return (
        texts_df.filter(~is_long)
        .mapInArrow(encode_short_texts, schema)
        .unionByName(with_duplicates_df)
    )


def decode_documents(df: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Add a `text` column decoded from each row's `ids` array, including special tokens.

    Null arrays decode to empty strings, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    _require_byte_level(tokenizer)

    def decode(id_lists: pa.Array) -> Iterator[tuple[str]]:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        for chunk in iter_runs(lengths_to_offsets(lengths)[:-1] // _DECODE_BATCH_SIZE):
            ids = id_lists[chunk].flatten().fill_null(-1).to_numpy()
            is_in_vocab = (ids >= 0) & (ids < tokenizer.n_ids)
            offsets = lengths_to_offsets(is_in_vocab)[
                lengths_to_offsets(lengths[chunk])
            ]
            yield from zip(_decode(tokenizer.encoder(), ids[is_in_vocab], offsets))

    return with_computed_columns(
        df, decode, "text string", col("ids").cast("array<long>")
    )


def split_text(text: bytes, leaf_bytes: int) -> list[bytes]:
    """Recursively halve UTF-8 text at character boundaries until no part exceeds `leaf_bytes`."""
    if len(text) <= leaf_bytes:
        return [text]
    middle = _find_character_start(text, len(text) // 2)
    return split_text(text[:middle], leaf_bytes) + split_text(text[middle:], leaf_bytes)


def merge_leaf_encodings(
    encoder: Encoder, leaf_encodings: Sequence[np.ndarray]
) -> np.ndarray:
    """Merge the independent encodings of consecutive non-empty leaves into the token ids of the full text."""
    text = flatten_bytes(encoder.token_bytes.take(np.concatenate(leaf_encodings)))[
        0
    ].tobytes()
    leaf_offsets = lengths_to_offsets(
        [encoder.token_lengths[ids].sum() for ids in leaf_encodings]
    )

    def merge_subtree(start: int, stop: int) -> _EncodedSpan:
        if stop - start == 1:
            return _EncodedSpan.at(
                leaf_offsets[start], leaf_encodings[start].astype(ID_TYPE), encoder
            )
        middle = (start + stop) // 2
        return _merge_spans(
            encoder, text, merge_subtree(start, middle), merge_subtree(middle, stop)
        )

    return merge_subtree(0, len(leaf_encodings)).ids


@dataclass(frozen=True)
class _EncodedSpan:
    """The token ids of a text span and the byte offsets of its token boundaries."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def at(cls, start: int, ids: np.ndarray, encoder: Encoder) -> _EncodedSpan:
        return cls(ids, start + lengths_to_offsets(encoder.token_lengths[ids]))

    def between(self, start: int, stop: int) -> np.ndarray:
        return self.ids[slice(*np.searchsorted(self.bounds, [start, stop]))]

    def meets(self, other: _EncodedSpan, start: int, stop: int) -> int | None:
        """Return the first offset between `start` and `stop` where both spans have the same token, or None."""
        indices = np.flatnonzero(
            (self.bounds[:-1] >= start) & (self.bounds[1:] <= stop)
        )
        other_indices = np.searchsorted(other.bounds, self.bounds[indices], "right") - 1
        matches = indices[
            (other.bounds[other_indices] == self.bounds[indices])
            & (other.ids[other_indices] == self.ids[indices])
        ]
        return self.bounds[matches[0]] if len(matches) else None


def _merge_spans(
    encoder: Encoder, text: bytes, left: _EncodedSpan, right: _EncodedSpan
) -> _EncodedSpan:
    start = left.bounds[0]
    boundary = right.bounds[0]
    stop = right.bounds[-1]
    margin = encoder.longest_added_token + _SPLIT_CONTEXT_BYTES
    radius = 3 * margin
    while True:
        low = _find_character_start(text, max(start, boundary - radius))
        high = _find_character_start(text, min(stop, boundary + radius))
        window = _EncodedSpan.at(low, encoder.encode_one(text[low:high]), encoder)
        splice_start = (
            start
            if low == start
            else window.meets(left, low + margin, boundary - margin)
        )
        splice_stop = (
            stop
            if high == stop
            else window.meets(right, boundary + margin, high - margin)
        )
        if splice_start is not None and splice_stop is not None:
            parts = [
                left.between(start, splice_start),
                window.between(splice_start, splice_stop),
                right.between(splice_stop, stop),
            ]
            return _EncodedSpan.at(start, np.concatenate(parts), encoder)
        radius *= 2


def _find_character_start(text: bytes, offset: int) -> int:
    while offset < len(text) and text[offset] & 0xC0 == 0x80:
        offset -= 1
    return offset


def _split_into_leaves(texts_df: DataFrame, leaf_bytes: int) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, text in enumerate(batch["text"]):
                leaves = split_text(text.as_py(), leaf_bytes)
                keys = batch.select(["doc_id", "variant"]).take(
                    [row_index] * len(leaves)
                )
                yield keys.append_column(
                    "leaf", pa.array(range(len(leaves)))
                ).append_column("text", pa.array(leaves))

    return texts_df.mapInArrow(
        split, "doc_id long, variant long, leaf long, text binary"
    )


def _decode(encoder: Encoder, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
    data, byte_offsets = flatten_bytes(encoder.token_bytes.take(ids))
    return [
        text.decode(errors="replace")
        for text in to_binary_array(data, byte_offsets[offsets]).to_pylist()
    ]


def _require_byte_level(tokenizer: BroadcastTokenizer) -> None:
    if not tokenizer.is_byte_level_bpe:
        raise ValueError(
            "this needs a byte-level BPE tokenizer without a normalizer or a prefix space"
        )
