from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import support
from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    EDGE_CASE_ROWS,
    create_documents_df,
    unpack_token_ids,
    generate_prose,
)
from tests.support import bag, collect_as_dicts
from yardbook.errors import MissingInputError, TableExistsError
from yardbook.llm import queries, rans
from yardbook.llm.queries import WORD_TOKENIZER
from yardbook.llm.token_files import read_token_files, write_token_files


def build_frequency_table(ids: np.ndarray) -> rans.FrequencyTable:
    return rans.FrequencyTable.from_counts(np.bincount(ids))


@settings(deadline=None, database=None, derandomize=True)
@given(
    ids=st.lists(
        st.integers(0, 3) | st.integers(0, 70_000), min_size=1, max_size=400
    ).map(np.array),
    block_ids=st.sampled_from([1, 50, 1000]),
    lanes=st.sampled_from([1, 4, 32]),
    data=st.data(),
)
def test_any_token_range_round_trips(ids, block_ids, lanes, data):
    table = build_frequency_table(ids)
    payload = rans.encode(ids, table, block_ids, lanes)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert rans.decode(payload, table).tolist() == ids.tolist()
    assert rans.decode(payload, table, start, stop).tolist() == ids[start:stop].tolist()


def test_payload_size_is_near_entropy_bound():
    ids = np.random.default_rng(0).zipf(1.2, 300_000) % 5_000
    counts = np.unique(ids, return_counts=True)[1]
    entropy_bytes = -(counts * np.log2(counts / len(ids))).sum() / 8
    assert (
        entropy_bytes
        < len(rans.encode(ids, build_frequency_table(ids)))
        < 1.02 * entropy_bytes
    )


def test_corruption_is_detected_and_isolated_to_its_block():
    ids = np.random.default_rng(1).integers(0, 900, 4_096)
    table = build_frequency_table(ids)
    payload = rans.encode(ids, table, block_ids=1_024)
    # Deliberately corrupt the payload by flipping one bit in the last block.
    corrupted_payload = payload[:-300] + bytes([payload[-300] ^ 1]) + payload[-299:]
    assert (
        rans.decode(corrupted_payload, table, 0, 3_072).tolist() == ids[:3_072].tolist()
    )
    for invalid_payload in (corrupted_payload, payload[:-8], payload[:40], payload[:5]):
        with pytest.raises(rans.CorruptPayloadError):
            rans.decode(invalid_payload, table)
    with pytest.raises(rans.CorruptPayloadError):
        rans.decode(payload, build_frequency_table(ids[1:]))
    with pytest.raises(ValueError, match="frequency 0"):
        rans.encode(np.array([0]), build_frequency_table(np.array([1])))


def test_edge_cases_round_trip_in_id_order_across_multiple_files(
    spark, shared, true_ids, tmp_path
):
    rows = [*((1000 - i, generate_prose(i, 40)) for i in range(90)), *EDGE_CASE_ROWS]
    path = str(tmp_path / "tokens")
    with support.settings(spark, SMALL_BATCH_CONF):
        write_token_files(
            create_documents_df(spark, rows),
            shared[WORD_TOKENIZER],
            1,
            path,
            file_ids=20_000,
            segment_ids=500,
        )
    stored_rows = collect_as_dicts(read_token_files(spark, path).orderBy("start"))
    assert len(list(tmp_path.glob("tokens/segments/*.parquet"))) > 2
    assert bag(
        (row["doc_id"], *unpack_token_ids(row["ids"])) for row in stored_rows
    ) == bag((doc_id, *true_ids(WORD_TOKENIZER, text), 1) for doc_id, text in rows)
    assert [row["doc_id"] for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row["start"] for row in stored_rows] == [
        0,
        *np.cumsum([row["n_tokens"] for row in stored_rows])[:-1],
    ]
    range_df = read_token_files(
        spark, path, stored_rows[30]["start"] - 1, stored_rows[70]["start"]
    )
    assert collect_as_dicts(range_df.orderBy("start")) == stored_rows[30:70]


def test_rows_with_same_id_are_written_by_multiple_tasks(
    spark, shared, true_ids, tmp_path
):
    rows = [(7, "a copy")] * 300 + [(None, generate_prose(i, 5)) for i in range(300)]
    path = str(tmp_path / "tokens")
    rows.append((2**63 - 1, "the last id"))
    write_token_files(
        create_documents_df(spark, rows), shared[WORD_TOKENIZER], 1, path, file_ids=200
    )
    assert (
        max(
            len(segment["doc_ids"])
            for segment in collect_as_dicts(spark.read.parquet(f"{path}/segments"))
        )
        < 150
    )
    stored_rows = collect_as_dicts(read_token_files(spark, path).orderBy("start"))
    assert [row["doc_id"] for row in stored_rows] == [7] * 300 + [2**63 - 1] + [
        None
    ] * 300
    assert [row["start"] for row in stored_rows] == [
        0,
        *np.cumsum([row["n_tokens"] for row in stored_rows])[:-1],
    ]
    assert bag(
        (row["doc_id"], *unpack_token_ids(row["ids"])) for row in stored_rows
    ) == bag((doc_id, *true_ids(WORD_TOKENIZER, text), 1) for doc_id, text in rows)


def test_empty_corpus_round_trips_and_existing_output_is_rejected(
    spark, shared, tmp_path
):
    path = str(tmp_path / "tokens")
    with pytest.raises(MissingInputError):
        read_token_files(spark, path)
    write_token_files(create_documents_df(spark), shared[WORD_TOKENIZER], 1, path)
    assert read_token_files(spark, path).count() == 0
    with pytest.raises(TableExistsError):
        write_token_files(create_documents_df(spark), shared[WORD_TOKENIZER], 1, path)


def test_sample_is_stored_losslessly(spark, sample_dir, sample_docs, true_ids):
    expected, start = [], 0
    for doc in sorted(sample_docs, key=lambda doc: doc["doc_id"]):
        ids = np.array([*true_ids(WORD_TOKENIZER, doc["text"]), 1], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert bag(queries.stored_tokens(spark, sample_dir)) == bag(expected)
