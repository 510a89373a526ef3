"""Test the skew-handling operators that distribute hot keys and duplicate rows across tasks."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    spark_partition_id,
    when,
)

from tests.support import bag, get_executed_plan, create_df, collect_as_dicts, settings
from yardbook.operators import running
from yardbook.operators.rows import (
    COPIES_PER_BLOCK,
    last_per_key,
    replicate_rows,
    multiset_difference,
)
from yardbook.operators.skew import HOT_KEY_SETTING, find_hot_keys, lookup_join


def create_skewed_df(spark, n_rows: int):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    return spark.range(n_rows, numPartitions=8).withColumn("key", key)


def max_partition_size(df, computed_column: str) -> int:
    """Return the largest partition's row count, reading `computed_column` so the optimizer cannot prune its step."""
    sizes_df = (
        df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("*"), F.max(computed_column))
    )
    return max(row[1] for row in sizes_df.collect())


def test_find_hot_keys_flags_only_keys_above_threshold(spark):
    df = create_skewed_df(spark, 30_000)
    assert find_hot_keys(df, ["key"]) is None
    with settings(spark, {HOT_KEY_SETTING: 2000}):
        assert bag(
            df.filter(find_hot_keys(df, ["key"])).select("key").distinct()
        ) == bag([(-1,)])


@pytest.mark.parametrize(
    ("hot_key_rows", "n_tasks"),
    [(1000, 8), (30, 8), (1, 150)],
    ids=["plain window", "two keys in slices", "slices shorter than the look-back"],
)
def test_running_aggregates_match_reference(spark, hot_key_rows, n_tasks):
    rng = random.Random(1)
    sizes = {"hot": 120, None: 60, "cold": 7, "single": 1}
    series = {
        key: [rng.randint(-9, 9) for _ in range(size)] for key, size in sizes.items()
    }
    rows, expected = [], {}
    for key, values in series.items():
        totals, sparse_values = list(accumulate(values)), [
            value if value > 7 else None for value in values
        ]
        for i, value in enumerate(values):
            rows.append((key, -i, value, sparse_values[i]))
            expected[key, -i] = {
                "position": i + 1,
                "total": totals[i],
                "best": max(values[:i], default=None),
                "peak": max(totals[:i], default=None),
                "previous": sparse_values[:i][-4:],
                "known": next(
                    (x for x in reversed(sparse_values[: i + 1]) if x is not None), None
                ),
            }
    rng.shuffle(rows)
    aggregates = {
        "position": running.position(),
        "total": running.total("value"),
        "best": running.max_before("value"),
        "peak": running.max_total_before("value"),
        "previous": running.previous_values("rare", 4),
        "known": running.last_non_null("rare"),
    }
    df = create_df(spark, "key string, at int, value int, rare int", rows)
    with settings(
        spark, {HOT_KEY_SETTING: hot_key_rows, "spark.sql.shuffle.partitions": n_tasks}
    ):
        actual = collect_as_dicts(
            running.with_running_aggregates(df, ["key"], [desc("at")], aggregates)
        )
    assert len(actual) == len(rows)
    assert {
        (row["key"], row["at"]): {name: row[name] for name in aggregates}
        for row in actual
    } == expected


def test_row_numbering_splits_hot_key_across_partitions(spark):
    small_partitions_conf = {
        HOT_KEY_SETTING: 2000,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, small_partitions_conf):
        numbered_df = running.with_running_aggregates(
            create_skewed_df(spark, 30_000), ["key"], ["id"], {"no": running.position()}
        )
        assert max_partition_size(numbered_df, "no") < 10_000 / 3


def test_lookup_join_with_aggregate_allows_aqe_skew_join(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    df = create_skewed_df(spark, 30_000)
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            lookup_join(df, df.groupBy("key").count(), ["key"])
        )


def test_lookup_join_is_null_safe(spark):
    df = create_df(spark, "key string", [("a",), ("",), (None,)])
    lookup_df = create_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert bag(lookup_join(df, lookup_df, ["key"])) == bag(
        [("a", 1), ("", None), (None, 2)]
    )


def test_replicate_rows_numbers_copies_consecutively_across_partitions(spark):
    n_copies = 20 * COPIES_PER_BLOCK + 1
    counts_df = create_df(
        spark,
        "name string, n bigint",
        [("none", 0), ("owed", -2), ("two", 2), ("many", n_copies)],
    )
    copies_df = replicate_rows(counts_df, "n")
    summary_df = copies_df.groupBy("name").agg(
        count("*"), count_distinct("copy_no"), F.max("copy_no")
    )
    assert bag(summary_df) == bag(
        [("two", 2, 2, 2), ("many", n_copies, n_copies, n_copies)]
    )
    assert max_partition_size(copies_df, "copy_no") < n_copies


def test_multiset_difference_handles_duplicates_and_nulls(spark):
    schema = "a string, b int"
    batch_df = create_df(
        spark, schema, [("x", 1)] * 3 + [("y", None)] * 2 + [(None, None), ("z", 1)]
    )
    stored_df = create_df(
        spark, schema, [("x", 1), ("y", None), ("y", None), ("y", None), ("w", 1)]
    )
    assert bag(multiset_difference(batch_df, stored_df)) == bag(
        [("x", 1), ("x", 1), (None, None), ("z", 1)]
    )


def test_last_per_key_preserves_nulls_in_latest_row(spark):
    df = create_df(
        spark,
        "no int, key string, value string",
        [(2, "a", None), (1, "a", "old"), (3, "b", "only")],
    )
    assert bag(last_per_key(df, ["key"], ["no"])) == bag(
        [(2, "a", None), (3, "b", "only")]
    )
