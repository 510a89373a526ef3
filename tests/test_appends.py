"""Tests that appends shuffle only duplicate candidates and still store each row exactly once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name, lit

from tests.support import bag, with_read_counter, create_df
from yardbook.operators import rows as row_operators
from yardbook.sources.raw import streamed_plays_folder


def messages(spark, start: int, end: int):
    ids_df = spark.range(start, end, numPartitions=2).withColumnRenamed("id", "feed_id")
    return ids_df.withColumn("season", lit(2025))


def test_new_rows_in_large_batch_are_written_without_shuffle(spark, tmp_path):
    folder = streamed_plays_folder(spark, str(tmp_path), messages(spark, 0, 0).schema)
    folder.append(messages(spark, 0, 10))
    assert len(folder.read().inputFiles()) == 1

    duplicates_df = messages(spark, 500_000, 500_004)
    assert folder.append(
        messages(spark, 0, 200_000).union(duplicates_df).union(duplicates_df)
    ) == [("2025", 0)]
    file_stats_df = (
        folder.read()
        .groupBy(input_file_name())
        .agg(F.min("feed_id"), F.max("feed_id"), count("*"))
    )
    expected = [
        (0, 9, 10),
        (10, 99_999, 99_990),
        (100_000, 199_999, 100_000),
        (500_000, 500_003, 4),
    ]
    assert sorted(row[1:] for row in file_stats_df.collect()) == expected


@pytest.mark.parametrize(
    "n_copies", [0, 1, 500], ids=["no copies", "one copy", "one message without end"]
)
def test_backlog_is_scanned_at_most_three_times(spark, tmp_path, n_copies):
    duplicates_df = messages(spark, 0, n_copies).withColumn("feed_id", lit(7))
    backlog_df, read_counter = with_read_counter(
        messages(spark, 0, 100).union(duplicates_df)
    )
    folder = streamed_plays_folder(spark, str(tmp_path), backlog_df.schema)
    assert folder.append(backlog_df) == [("2025", 0)]
    assert read_counter.value <= 3 * (100 + n_copies)
    assert bag(folder.read()) == bag(messages(spark, 0, 100))


@pytest.mark.parametrize("n_stored", [0, 2], ids=["first batch", "later batch"])
def test_append_handles_null_keys_null_seasons_and_empty_batches(
    spark, tmp_path, n_stored
):
    schema = "feed_id bigint, season int, description string"
    rows = [(1, 2025, None), (2, None, ""), (-3, 7, "run"), (None, 2025, "unnumbered")]
    folder = streamed_plays_folder(
        spark, str(tmp_path), create_df(spark, schema).schema
    )
    folder.append(create_df(spark, schema, rows[:n_stored]))
    assert folder.append(messages(spark, 0, 10).filter("feed_id < 0")) == []
    partitions = folder.append(create_df(spark, schema, rows * 2))
    assert bag(partitions) == bag(
        [("2025", 0), ("unknown", 0), ("unknown", 4095), ("2025", None)]
    )
    assert bag(folder.read()) == bag(rows)


def test_large_backlog_is_written_without_shuffle(spark, tmp_path):
    folder = streamed_plays_folder(spark, str(tmp_path), messages(spark, 0, 0).schema)
    folder.append(messages(spark, 0, 200_000))
    file_stats_df = (
        folder.read().groupBy(input_file_name()).agg(F.min("feed_id"), count("*"))
    )
    assert sorted(row[1:] for row in file_stats_df.collect()) == [
        (0, 100_000),
        (100_000, 100_000),
    ]


@pytest.mark.parametrize("crowded", [False, True])
def test_duplicate_or_existing_keys_are_never_classified_as_unique(
    spark, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(row_operators, "MARKER_WORDS", 1)
    unique_rows = [(key,) for key in range(100, 400)]
    duplicate_rows = [(key,) for key in (None, *range(-10, 10))] * 2 + [(50,)]
    incoming_df = create_df(spark, "key bigint", unique_rows + duplicate_rows)
    existing_df = create_df(spark, "key int", [(50,), (51,)])
    confirmed_unique, candidates = map(
        bag, row_operators.split_duplicate_candidates(incoming_df, ["key"], existing_df)
    )
    assert confirmed_unique + candidates == bag(unique_rows + duplicate_rows)
    assert confirmed_unique and (
        confirmed_unique < bag(unique_rows)
        if crowded
        else confirmed_unique == bag(unique_rows)
    )
