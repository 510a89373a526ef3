"""Test that a large feed is repartitioned before sorting, even when it has few input partitions."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import least, lit, spark_partition_id

from tests.support import bag, get_executed_plan, settings
from yardbook.operators import skew
from yardbook.warehouse.facts import snap_counts


@pytest.mark.parametrize(
    "n_redeliveries", [0, 300_000], ids=["even feed", "one play without end"]
)
def test_large_feed_is_not_sorted_in_scan_stage(spark, n_redeliveries):
    ids_df = spark.range(600_000 + n_redeliveries, numPartitions=2).select(
        least("id", lit(599_999)).alias("id")
    )
    plays_df = ids_df.selectExpr(
        "id AS feed_id",
        "string(id % 200) AS game_id",
        "int(id div 200 % 1500) AS play_no",
        "7L AS posteam_id",
        "if(id < 300000, 'benched', 'a;b;a') AS offense_players",
    )
    snaps_df = snap_counts(plays_df)
    assert bag(snaps_df) == bag(
        (str(game), 7, player, 1500, 1500, 1.0)
        for game in range(200)
        for player in "ab"
    )
    scan_stage = (
        get_executed_plan(snaps_df, final=False)
        .partition("Range (")[0]
        .rpartition("Exchange ")[2]
    )
    assert "Sort" not in scan_stage


def test_repartition_for_sort_bounds_partition_size_as_skewed_input_grows(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_PORTION", 1000)
    with settings(
        spark, {skew.HOT_KEY_SETTING: 1000, "spark.sql.shuffle.partitions": 2}
    ):
        for n_rows in (12_000, 48_000):
            df = spark.range(n_rows, numPartitions=n_rows // 1500).selectExpr(
                "if(id % 3 = 0, -1, id) AS key"
            )
            partition_sizes = bag(
                skew.repartition_for_sort(df, ["key"]).select(spark_partition_id())
            )
            assert (
                partition_sizes.total() == n_rows
                and max(partition_sizes.values()) < 3000
            )
