"""Test that deduplicating plays to their latest version shuffles only those delivered more than once."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import bag, with_read_counter, get_executed_plan, create_df
from yardbook.operators.plays import get_latest_plays_with_counts

DELIVERY_SCHEMA = "feed_id bigint, game_id string, play_no bigint, description string"


def test_unique_plays_are_not_shuffled_and_duplicates_are_counted(spark):
    unique_df = spark.range(400, numPartitions=4).selectExpr(
        "id feed_id", "'A' game_id", "id play_no", "'run' description"
    )
    corrected = [(500, "B", 1, "old"), (501, "B", 1, None), (500, "B", 1, "old")]
    incomplete = [
        (None, "B", 2, "unnumbered"),
        (502, None, 1, "no game"),
        (503, "B", None, "no play"),
    ]
    latest_df = get_latest_plays_with_counts(
        unique_df.union(create_df(spark, DELIVERY_SCHEMA, corrected + incomplete))
    )
    actual = latest_df.withColumn("task", spark_partition_id()).collect()
    assert bag(tuple(row) for row in actual if row.game_id == "A") == bag(
        (i, "A", i, "run", 1, 1, i // 100) for i in range(400)
    )
    assert bag(row[:-1] for row in actual if row.game_id != "A") == bag(
        [(501, "B", 1, None, 2, 3), (None, "B", 2, "unnumbered", 0, 1)]
    )


def create_deliveries_df(
    spark, n_rows: int, game_id: str, feed_id: str = "id", play_no: str = "id"
):
    columns = (
        f"{feed_id} feed_id",
        f"'{game_id}' game_id",
        f"{play_no} play_no",
        "'run' description",
    )
    return spark.range(n_rows, numPartitions=2).selectExpr(*columns)


def test_feed_with_few_duplicates_is_read_at_most_three_times(spark):
    feed_df, n_read = with_read_counter(
        create_deliveries_df(spark, 97, "A").union(
            create_deliveries_df(spark, 3, "B", "id % 2", "1")
        )
    )
    actual = bag(get_latest_plays_with_counts(feed_df))
    assert actual.total() == 98 and (1, "B", 1, "run", 2, 3) in actual
    assert n_read.value <= 3 * 100


@pytest.mark.parametrize(
    ("n_single", "feed_id", "play_no", "expected"),
    [
        (30_000, "id", "1", {(2000, 2000): 1}),
        (30_000, "7", "1", {(1, 2000): 1}),
        (1000, "id % 400", "id % 200", {(2, 10): 200}),
    ],
    ids=[
        "one play with many versions",
        "one message without end",
        "many plays repeated",
    ],
)
def test_heavily_duplicated_plays_are_deduplicated_map_side(
    spark, n_single, feed_id, play_no, expected
):
    feed_df = create_deliveries_df(spark, n_single, "A").union(
        create_deliveries_df(spark, 2000, "B", feed_id, play_no)
    )
    latest_df = get_latest_plays_with_counts(feed_df)
    assert bag(latest_df, "n_versions", "n_deliveries") == {
        (1, 1): n_single,
        **expected,
    }
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial",
        get_executed_plan(latest_df, final=False),
    )


@pytest.mark.parametrize("n_single", [0, 400], ids=["mostly repeats", "few repeats"])
def test_handles_null_ids_duplicates_and_similar_game_ids_at_any_duplicate_rate(
    spark, n_single
):
    rows = [(None, "B", 1, "unnumbered")] * 2 + [
        (None, "B", 2, "old"),
        (-5, "B", 2, None),
        (-5, "B", 2, None),
    ]
    rows += [
        (1, "", 0, "old"),
        (3, "", 0, "new"),
        (1, "", 0, "old"),
        (2, "", 0, "old"),
        (3, "b", 1, "lower"),
    ]
    rows += [(4, None, 1, "no game"), (5, "B", None, "no play")] * 2
    latest_df = get_latest_plays_with_counts(
        create_deliveries_df(spark, n_single, "A").union(
            create_df(spark, DELIVERY_SCHEMA, rows)
        )
    )
    assert bag(latest_df.filter("game_id != 'A'")) == bag(
        [
            (None, "B", 1, "unnumbered", 0, 2),
            (-5, "B", 2, None, 1, 3),
            (3, "", 0, "new", 3, 4),
            (3, "b", 1, "lower", 1, 1),
        ]
    )
    assert latest_df.count() == n_single + 4


@pytest.mark.parametrize(
    "given", [[], [(1, None, 1, "no game")]], ids=["no rows", "no complete key"]
)
def test_feed_without_valid_plays_returns_no_rows(spark, given):
    assert not bag(
        get_latest_plays_with_counts(create_df(spark, DELIVERY_SCHEMA, given))
    )
