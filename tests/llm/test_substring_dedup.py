from __future__ import annotations

import random
from itertools import count

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import input_file_name
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    SMALL_BATCH_CONF,
    EDGE_CASE_ROWS,
    create_documents_df,
    split_words,
)
from tests.support import assert_same_table, bag, collect_as_dicts, settings
from yardbook.llm import queries, substring_dedup
from yardbook.llm.substring_dedup import (
    remove_duplicate_substrings,
    find_duplicate_substrings,
)
from yardbook.llm.word_windows import Windows


def generate_numbered_words(prefix: str, n_words: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(n_words))


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed = split_words(row[1]), set()
        for i in range(len(words) - window + 1):
            if (ngram := tuple(words[i : i + window])) in seen:
                removed.update(range(i, i + window))
            seen.add(ngram)
        results[row] = (
            row[0],
            len(words),
            len(removed),
            *(word for i, word in enumerate(words) if i not in removed),
        )
    return [results[row] for row in rows]


def collect_results(deduped_df) -> list[tuple]:
    return [
        (row["doc_id"], row["n_words"], row["n_removed"], *split_words(row["text"]))
        for row in collect_as_dicts(deduped_df)
    ]


@pytest.mark.parametrize(
    ("window", "alphabet", "max_parcels"),
    [(12, "ab", 4096), (7, "abcd", 3), (3, "abcdefghij", 2)],
    ids=[
        "three levels",
        "an odd window through one relay",
        "one level through two relays",
    ],
)
def test_small_vocabulary_documents_match_brute_force(
    spark, monkeypatch, window, alphabet, max_parcels
):
    monkeypatch.setattr(substring_dedup, "MAX_PARCELS", max_parcels)
    rng = random.Random(window)
    doc_ids = rng.sample(range(-500, 500), 60)
    rows = [
        (doc_id, " ".join(rng.choices(alphabet, k=rng.randrange(90))))
        for doc_id in doc_ids
    ]
    rows += rows[:3]
    with settings(spark, SMALL_BATCH_CONF):
        deduped_df = remove_duplicate_substrings(
            create_documents_df(spark, rows), window, first_level=3
        )
        assert bag(collect_results(deduped_df)) == bag(brute_force_dedup(rows, window))


def test_edge_cases_match_brute_force_and_preserve_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (60, generate_numbered_words("a", 30)),
        (61, generate_numbered_words("a", 30)),
        (61, generate_numbered_words("b", 30)),
    ]
    docs_df = create_documents_df(spark, rows)
    deduped_df = remove_duplicate_substrings(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "n_removed", "removed"]
    assert bag(collect_results(deduped_df)) == bag(brute_force_dedup(rows, 20))
    assert bag(deduped_df.filter("n_removed = 0"), "doc_id", "text") <= bag(rows)
    assert remove_duplicate_substrings(create_documents_df(spark)).count() == 0


def test_null_id_documents_are_distributed_across_tasks(spark):
    rows = [(None, f"own{i} {generate_numbered_words('a', 12)}") for i in range(400)]
    with settings(spark, SMALL_BATCH_CONF):
        spans_df = find_duplicate_substrings(
            create_documents_df(spark, rows), first_level=10
        )
    assert bag(spans_df) == bag([(None, 10, 1, 13)] * 400)
    rows_per_task_df = (
        spark.read.parquet(*spans_df.inputFiles()).groupBy(input_file_name()).count()
    )
    assert max(n_rows for _, n_rows in rows_per_task_df.collect()) < 250


def test_documents_with_same_id_stay_distinct_on_hash_prefix_collision(spark):
    passage = generate_numbered_words("a", 30)
    text_by_hash_prefix = {}
    for text in (f"own{i} {passage}" for i in count()):
        if (
            colliding_text := text_by_hash_prefix.setdefault(
                xxh64_intdigest(text.encode(), 42) >> 32, text
            )
        ) != text:
            break
    deduped_df = remove_duplicate_substrings(
        create_documents_df(spark, [(None, text), (None, colliding_text)])
    )
    assert bag(deduped_df, "n_words", "n_removed") == bag([(31, 0), (31, 30)])


def test_removes_only_duplicates_of_at_least_twenty_words_and_preserves_whitespace(
    spark,
):
    twenty_words = generate_numbered_words("a", 20)
    nineteen_words = generate_numbered_words("b", 19)
    rows = [
        (1, f"{twenty_words} {nineteen_words}"),
        (2, f" x  y {twenty_words}\n\nz\t{nineteen_words}\n"),
        (3, f"{twenty_words} w {twenty_words}"),
    ]
    deduped_rows = collect_as_dicts(
        remove_duplicate_substrings(create_documents_df(spark, rows)).orderBy("doc_id")
    )
    assert [row["text"] for row in deduped_rows] == [
        rows[0][1],
        f" x  y\n\nz\t{nineteen_words}\n",
        "w",
    ]
    assert deduped_rows[2]["removed"] == [
        {"start": 0, "stop": 20},
        {"start": 21, "stop": 41},
    ]


def test_window_size_doubles_until_no_candidates_remain(spark):
    long_passage = generate_numbered_words("a", 25)
    short_passage = generate_numbered_words("b", 12)
    spans_df = find_duplicate_substrings(
        create_documents_df(
            spark,
            [
                (1, f"{long_passage} x {short_passage}"),
                (2, f"y {long_passage}"),
                (3, short_passage),
            ],
        ),
        10,
    )
    assert bag(spans_df) == bag(
        [
            (1, 10, 0, 25),
            (1, 10, 26, 38),
            (2, 10, 1, 26),
            (3, 10, 0, 12),
            (1, 20, 0, 25),
            (2, 20, 1, 26),
        ]
    )


def test_window_equality_requires_both_fingerprint_halves_to_match():
    positions = np.array([[2**63 - 1, -(2**63), 5, 5], [0, 9, 2**62, 1]])
    windows = Windows(positions, np.array([[7, 7, 7, 7], [1, 2, 1, 3]], np.uint64))
    assert [flags.tolist() for flags in windows.compare()] == [
        [True, False, False, False],
        [True, False, True, False],
    ]
    unpacked = Windows.unpack(
        pa.table(windows.pack(np.array([3, 3, 3, 70_000]))), wide=True
    )
    assert np.array_equal(unpacked.places, positions) and np.array_equal(
        unpacked.prints, windows.prints
    )


def test_sample_matches_reference_definition(spark, sample_dir, defined_result):
    assert_same_table(
        queries.removed_repeats(spark, sample_dir).toArrow(),
        defined_result("removed_repeats"),
    )
