from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import support
from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    EDGE_CASE_ROWS,
    create_documents_df,
    unpack_token_ids,
)
from tests.support import bag, collect_as_dicts
from yardbook.llm import queries
from yardbook.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from yardbook.llm.queries import BYTE_TOKENIZER


def get_validated_sequence_lengths(chunks: list[dict], window: int) -> list[int]:
    """Return the sequence lengths, asserting that each sequence is contiguous and fits the context window."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= window
    return list(sequence_lengths.values())


@settings(deadline=None, database=None, derandomize=True)
@given(data=st.data(), window=st.sampled_from([1, 7, 8, 100]))
def test_packer_selects_best_fit_bin(data, window):
    packer = BestFitPacker(window)
    remaining_capacities = []
    for length in data.draw(st.lists(st.integers(1, window), max_size=80)):
        best_fit_capacity = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=None,
        )
        bin_index, offset = packer.place(length)
        if best_fit_capacity is None:
            remaining_capacities.append(window)
        assert (
            remaining_capacities[bin_index]
            == (best_fit_capacity or window)
            == window - offset
        )
        remaining_capacities[bin_index] -= length


def test_splits_edge_case_rows_only_at_window_boundaries(spark, shared, true_ids):
    with support.settings(spark, SMALL_BATCH_CONF):
        chunks = collect_as_dicts(
            pack_documents(
                create_documents_df(spark, EDGE_CASE_ROWS),
                shared[BYTE_TOKENIZER],
                70_000,
                300,
                8,
            )
        )
    expected = [
        (doc_id, [*true_ids(BYTE_TOKENIZER, text), 70_000])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert bag(
        (
            chunk["doc_id"],
            chunk["start"],
            chunk["doc_tokens"],
            *unpack_token_ids(chunk["ids"]),
        )
        for chunk in chunks
    ) == bag(
        (doc_id, start, len(ids), *ids[start : start + 300])
        for doc_id, ids in expected
        for start in range(0, len(ids), 300)
    )
    get_validated_sequence_lengths(chunks, 300)
    assert (
        pack_documents(create_documents_df(spark), shared[BYTE_TOKENIZER], 1).count()
        == 0
    )


def test_distributes_documents_with_null_ids_across_shards(spark, shared):
    docs = create_documents_df(spark, [(None, f"text {i}") for i in range(400)])
    chunks = collect_as_dicts(
        pack_documents(docs, shared[BYTE_TOKENIZER], end_id=1, docs_per_shard=50)
    )
    assert (
        len(chunks) == 400
        and max(Counter(chunk["sequence_id"] >> 32 for chunk in chunks).values()) < 100
    )


def test_packs_longest_chunks_first_and_pads_sequences(spark, shared):
    docs = create_documents_df(
        spark,
        [
            (doc_id, " a" * (length - 1))
            for doc_id, length in enumerate([3, 6, 4, 7, 9, 8, 4, 10])
        ],
    )
    chunks_df = pack_documents(docs, shared[BYTE_TOKENIZER], end_id=1, window=10)
    sequences = {
        tuple(row["doc_ids"]): unpack_token_ids(row["ids"])
        for row in collect_as_dicts(assemble_sequences(chunks_df, 5, window=10))
    }
    assert set(sequences) == {(7,), (4,), (5,), (3, 0), (1, 2), (6,)}
    assert sequences[3, 0] == [257] * 6 + [1, 257, 257, 1]
    assert sequences[(4,)] == [257] * 8 + [1, 5]
    assert (len(sequences[(5,)]), len(sequences[(6,)])) == (8, 4)


def test_packs_all_sample_tokens_with_low_padding_overhead(
    spark, sample_dir, sample_docs, true_ids
):
    chunks = collect_as_dicts(queries.packed_pieces(spark, sample_dir))
    token_ids = {
        doc["doc_id"]: np.array([*true_ids(BYTE_TOKENIZER, doc["text"]), 1], "<u4")
        for doc in sample_docs
    }
    for chunk in chunks:
        assert chunk["ids_crc32"] == zlib.crc32(
            token_ids[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        )
    lengths = get_validated_sequence_lengths(chunks, 2048)
    assert (
        sum(lengths) == sum(map(len, token_ids.values())) > 0.99 * 2048 * len(lengths)
    )
