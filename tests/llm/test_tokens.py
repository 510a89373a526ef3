"""Tests that batch encoding and tree concatenation produce exactly the same token IDs as the tokenizer library."""

from __future__ import annotations

import json
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
)
from tests.support import bag, create_df, collect_as_dicts
from yardbook.llm import bpe, queries, tokens
from yardbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER

# Synthetic fragments that trigger context-dependent splitting and merging.
FRAGMENTS = [
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "　",
    "'",
    "'s",
    "'ll",
    "re",
    "a",
    "the",
    "A",
    "0",
    "12",
]
FRAGMENTS += [
    "-",
    "=",
    ".",
    "é",
    "é",
    "́",
    "Σ",
    "語",
    "😀",
    "<|",
    "<|endoftext|>",
    "endoftext|>",
    "\x1c",
]
FRAGMENTS += [" İs", " word", "\nline", ",", "*", ")"]
TEXTS = st.lists(
    st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1] * 12 + [2, 3, 37, 300])),
    max_size=150,
).map(lambda parts: "".join(fragment * times for fragment, times in parts))


def encode_all(encoder: tokens.Encoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.binary()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS | st.text(), min_size=1, max_size=4))
def test_per_word_encoding_matches_library(shared, true_ids, name, texts):
    assert encode_all(shared[name].encoder(), texts) == [
        true_ids(name, text) for text in texts
    ]


def test_word_cache_eviction_does_not_change_encoding(spark, true_ids, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    encoder = tokens.BroadcastTokenizer(spark, BYTE_TOKENIZER).encoder()
    for text in (generate_prose(seed, 200) for seed in range(5)):
        assert encode_all(encoder, [text]) == [true_ids(BYTE_TOKENIZER, text)]


def test_unrecognized_tokenizer_encodes_full_texts_without_truncation(
    spark, library, tmp_path
):
    config = json.loads(library[BYTE_TOKENIZER].to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    custom_tokenizer = Tokenizer.from_str(json.dumps(config))
    expected = [
        custom_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS[:9]
    ]
    custom_tokenizer.enable_truncation(2)
    custom_tokenizer.save(str(tmp_path / "other.json"))
    tokenizer = tokens.BroadcastTokenizer(spark, "other.json", str(tmp_path))
    assert encode_all(tokenizer.encoder(), EDGE_CASE_TEXTS[:9]) == expected
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode_documents(create_documents_df(spark), tokenizer)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    text=TEXTS.filter(bool),
    times=st.integers(1, 9),
    leaf_bytes=st.sampled_from([8, 50, 300, 700, 2000]),
)
def test_merged_leaf_encodings_match_full_text_encoding(
    shared, true_ids, text, times, leaf_bytes
):
    encoder, text = shared[BYTE_TOKENIZER].encoder(), (text * times)[: 20 * leaf_bytes]
    leaves = [
        encoder.encode_one(chunk) for chunk in bpe.split_text(text.encode(), leaf_bytes)
    ]
    assert bpe.merge_leaf_encodings(encoder, leaves).tolist() == true_ids(
        BYTE_TOKENIZER, text
    )


def test_merging_prose_leaves_reencodes_only_a_small_window(shared, monkeypatch):
    encoder = shared[BYTE_TOKENIZER].encoder()
    window_sizes = []
    encode_one = encoder.encode_one
    leaves = [
        encode_one(chunk)
        for chunk in bpe.split_text(generate_prose(5, 8_000).encode(), 4096)
    ]
    monkeypatch.setattr(
        encoder,
        "encode_one",
        lambda text: window_sizes.append(len(text)) or encode_one(text),
    )
    bpe.merge_leaf_encodings(encoder, leaves)
    assert len(window_sizes) == len(leaves) - 1 and max(window_sizes) < 300


def test_encodes_and_decodes_edge_cases(spark, shared, true_ids):
    rows = [
        *EDGE_CASE_ROWS,
        EDGE_CASE_ROWS[11],
        (12, generate_prose(9, 900)),
        (None, "é" * 3001),
    ]
    encoded_df = bpe.encode_documents(
        create_documents_df(spark, rows),
        shared[BYTE_TOKENIZER],
        leaf_bytes=1000,
        decoded=True,
    )
    assert bag(
        (row["doc_id"], tuple(row["ids"]), row["decoded"])
        for row in collect_as_dicts(encoded_df)
    ) == bag(
        (doc_id, tuple(true_ids(BYTE_TOKENIZER, text)), text or "")
        for doc_id, text in rows
    )
    assert (
        bpe.encode_documents(create_documents_df(spark), shared[BYTE_TOKENIZER]).count()
        == 0
    )


def test_decoding_arbitrary_ids_matches_library(spark, shared, library):
    id_lists = [
        np.random.default_rng(seed).integers(0, upper_bound, 300).tolist()
        for seed, upper_bound in enumerate([256, 256, 60_000])
    ]
    id_lists += [list(range(50_257)), []]
    encoded_df = create_df(
        spark,
        "doc_id long, ids array<int>",
        enumerate([*id_lists, None, [None, 64, -1]]),
    )
    decoded_rows = collect_as_dicts(
        bpe.decode_documents(encoded_df, shared[BYTE_TOKENIZER]).orderBy("doc_id")
    )
    expected = [
        library[BYTE_TOKENIZER].decode(ids, skip_special_tokens=False)
        for ids in id_lists
    ]
    assert [row["text"] for row in decoded_rows] == [*expected, "", "a"]


def test_sample_round_trips(spark, sample_dir, sample_docs, true_ids):
    def build_expected_row(doc: dict) -> tuple:
        ids = true_ids(BYTE_TOKENIZER, doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"] or "")
        )
        return doc["doc_id"], len(ids), *digests

    assert bag(queries.token_round_trips(spark, sample_dir)) == bag(
        map(build_expected_row, sample_docs)
    )
