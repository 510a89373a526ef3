from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    unpack_token_ids,
    generate_prose,
    split_words,
)
from tests.support import create_arrow_table, bag, create_df, collect_as_dicts
from yardbook.llm.queries import BYTE_TOKENIZER, END_ID

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_documents(output_dir, texts: list[str | None]) -> str:
    rows = [
        (doc_id, text, "aa", None, text and len(text))
        for doc_id, text in enumerate(texts)
    ]
    pq.write_table(create_arrow_table(SCHEMA, rows), output_dir / "documents.parquet")
    return str(output_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, true_ids, tmp_path):
    original = generate_prose(1, 3000)
    unique_prefix = generate_prose(2, 200)
    clean = generate_prose(3, 200)
    partial_duplicate = unique_prefix + " " + " ".join(split_words(original)[500:560])
    texts = [
        original,
        "1234 5678",
        None,
        original.replace(" ", "\t"),
        original + " appended",
        partial_duplicate,
        clean,
    ]
    token_ids_by_doc = {}
    for chunk in collect_as_dicts(
        corpus_pipeline.run(spark, write_documents(tmp_path, texts)).orderBy("start")
    ):
        token_ids_by_doc.setdefault(chunk["doc_id"], []).extend(
            unpack_token_ids(chunk["ids"])
        )
    expected_texts = {0: original, 5: unique_prefix, 6: clean}
    assert token_ids_by_doc == {
        doc_id: [*true_ids(BYTE_TOKENIZER, text), END_ID]
        for doc_id, text in expected_texts.items()
    }


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).count() == 0


def test_substring_dedup_updates_n_chars_and_drops_emptied_documents(spark):
    passage = " ".join(map(str, range(30)))
    texts = [passage, passage, f"é {passage}"]
    docs = create_df(
        spark,
        SCHEMA,
        [(doc_id, text, "aa", "s", 7) for doc_id, text in enumerate(texts)],
    )
    assert bag(corpus_pipeline.cut_repeated_passages(spark, docs, "")) == bag(
        [(0, passage, "aa", "s", 7), (2, "é", "aa", "s", 1)]
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_and_preserves_schema(spark, stage):
    docs = create_documents_df(spark, EDGE_CASE_ROWS).withColumns(
        {"lang": when(col("doc_id") % 2 == 0, "aa"), "n_chars": lit(None).cast("long")}
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, "")
    assert {12, 50, 51} <= {row["doc_id"] for row in collect_as_dicts(result_df)}
    assert stage == "packing" or result_df.dtypes == docs.dtypes
