from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, length

from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
)
from tests.support import assert_same_table, bag, settings
from yardbook.llm import exact_dedup, queries

PREAMBLE = generate_prose(7, 40)
ROWS = [
    *EDGE_CASE_ROWS,
    *((1000 - i, "a hot\ntext" if i % 2 else "a  hot text") for i in range(200)),
    *((2000 + i, f"{PREAMBLE} {i % 70}") for i in range(150)),
    *enumerate(["A hot text", " a hot text", "a hot text", "a hot text "], 3000),
]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("checksums_collide", [False, True])
def test_groups_duplicates_across_batches_and_partitions(
    spark, monkeypatch, checksums_collide
):
    if checksums_collide:
        monkeypatch.setattr(
            F, "crc32", lambda content: (length(content) % 2).cast("long")
        )
    with settings(spark, SMALL_BATCH_CONF):
        assert bag(
            exact_dedup.find_duplicates(create_documents_df(spark, ROWS)).drop(
                "text_hash"
            )
        ) == bag(brute_force_dedup(ROWS))


def test_spreads_hot_key_across_range_partitions(spark):
    with settings(spark, SMALL_BATCH_CONF):
        partitioned_df = spark.read.parquet(
            *exact_dedup.find_duplicates(create_documents_df(spark, ROWS)).inputFiles()
        )
    assert (
        max(
            size
            for _, size in partitioned_df.groupBy(input_file_name()).count().collect()
        )
        < len(ROWS) / 5
    )


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    docs = create_documents_df(spark, ROWS)
    deduped_df = exact_dedup.drop_duplicates(docs)
    assert deduped_df.columns == docs.columns and bag(deduped_df) <= bag(docs)
    assert bag(deduped_df, "doc_id") == bag(
        (row[0],) for row in brute_force_dedup(ROWS) if row[3]
    )
    assert exact_dedup.drop_duplicates(create_documents_df(spark)).count() == 0


def test_matches_reference_sql_on_sample_data(spark, sample_dir, defined_result):
    assert_same_table(
        queries.exact_copies(spark, sample_dir).toArrow(),
        defined_result("exact_copies"),
    )
