"""Hot key detection, repartitioning and joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from yardbook.session import n_tasks

HOT_KEY_SETTING = "spark.yardbook.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
ROWS_PER_PORTION = 500_000

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_OF_HOT_KEY = 100


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and is split across tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate that matches rows with hot keys, or None if no key is hot.

    Key frequencies are estimated from a sample. The predicate only selects between exact execution
    strategies, so an estimation error affects performance but never correctness.
    """
    threshold = hot_key_rows(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_OF_HOT_KEY / threshold)
    key_hash = xxhash64(*key)
    sample_counts = (
        rows.select(key_hash.alias("hash"))
        .sample(fraction, seed=0)
        .groupBy("hash")
        .count()
    )
    hot_keys = (
        sample_counts.filter(col("count") > threshold * fraction)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    hashes = [row["hash"] for row in hot_keys.collect()]
    return key_hash.isin(hashes) if hashes else None


def repartition_for_sort(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by `key` into partitions small enough to sort with little memory.

    Input that fits in one partition is returned unchanged. Hot keys are salted with the input partition
    id, so a downstream aggregation can partially aggregate them before the final shuffle.
    """
    n_partitions = rows.count() // ROWS_PER_PORTION + 1
    if n_partitions == 1:
        return rows
    is_hot = find_hot_keys(rows, key)
    salt_columns = [] if is_hot is None else [when(is_hot, spark_partition_id())]
    return rows.repartition(
        max(n_partitions, n_tasks(rows.sparkSession)), *key, *salt_columns
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table of any size that has one row per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. A table just aggregated by the join key would reuse its partitioning and leave
    the hot key in one task; the null-safe condition forces a new shuffle.
    """
    key_aliases = {name: f"_other_{name}" for name in key}
    join_condition = [col(name).eqNullSafe(col(key_aliases[name])) for name in key]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], salt: str, how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table that has few rows per key, salting each key to spread it across all tasks.

    `salt` names a column that varies within a key. A lookup row is replicated only to the salt buckets
    containing its key, so a rare key needs one copy. `rows` is scanned twice. Null keys never match.
    """
    salted = rows.withColumn(
        "_lane", pmod(xxhash64(salt), lit(n_tasks(rows.sparkSession)))
    )
    replicated_lookup = salted.select(*key, "_lane").distinct().join(lookup, list(key))
    return salted.join(replicated_lookup, [*key, "_lane"], how).drop("_lane")
