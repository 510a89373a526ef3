"""Deduplicate the play feed and extract the players involved in each play."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    explode,
    floor,
    lit,
    max_by,
    nullif,
    struct,
    when,
    zeroifnull,
)

from yardbook.operators.columns import drop_null_keys
from yardbook.operators.rows import (
    find_duplicate_keys,
    last_per_key,
    split_duplicate_candidates,
)
from yardbook.operators.skew import repartition_for_sort

PLAY_KEY = ("game_id", "play_no")
BALL_HANDLER_COLUMNS = ("passer_player_id", "rusher_player_id", "receiver_player_id")

# More plays than a real game has, so only a game_id shared by many games is split across tasks.
MAX_COLOCATED_PLAYS = 1000

# A play with more deliveries than this is deduplicated map-side before it is shuffled to a single task.
MAX_COLOCATED_DELIVERIES = 1000

# Counting needs about a tenth of the columns. Above this fraction of duplicates, a second scan moves less data.
MAX_FULL_ROW_SHUFFLE_FRACTION = 0.1


def get_latest_plays(plays: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns from each play's latest version, the delivery with the highest feed_id.

    Spark uses a sort-based aggregation for this, so a large feed is first repartitioned by game.
    """
    deliveries = drop_null_keys(plays, PLAY_KEY).withColumn(
        "_stretch", floor(col("play_no") / MAX_COLOCATED_PLAYS)
    )
    versions = repartition_for_sort(deliveries, ["game_id", "_stretch"]).groupBy(
        *PLAY_KEY, "_stretch"
    )
    latest = max_by(struct(*columns), "feed_id").alias("latest")
    return versions.agg(latest).select(*PLAY_KEY, "latest.*")


def get_latest_plays_with_counts(plays: DataFrame) -> DataFrame:
    """Return all columns of each play's latest version, with its version and delivery counts.

    A play delivered only once needs no deduplication or shuffle. The rest are counted and ranked in
    the same shuffle, unless the duplicate key statistics show that this would create oversized tasks.
    """
    valid_plays = drop_null_keys(plays, PLAY_KEY)
    key_stats = find_duplicate_keys(valid_plays, PLAY_KEY)
    unique_plays, duplicate_candidates = split_duplicate_candidates(
        valid_plays, PLAY_KEY, marks=key_stats.marks
    )
    if (
        key_stats.most > MAX_COLOCATED_DELIVERIES
        or key_stats.n_repeated > MAX_FULL_ROW_SHUFFLE_FRACTION * key_stats.n_rows
    ):
        deduplicated = _rank_and_count_two_scans(duplicate_candidates)
    else:
        deduplicated = _rank_and_count_single_scan(duplicate_candidates)
    counts = {
        "n_versions": col("feed_id").isNotNull().cast("bigint"),
        "n_deliveries": lit(1).cast("bigint"),
    }
    return (
        unique_plays.withColumns(counts)
        .unionByName(deduplicated)
        .select(*plays.columns, "n_versions", "n_deliveries")
    )


def _rank_and_count_single_scan(deliveries: DataFrame) -> DataFrame:
    """Deduplicate and count in one scan and one shuffle, which sends all deliveries of a play to one task."""
    latest_first = Window.partitionBy(*PLAY_KEY).orderBy(desc("feed_id"))
    play_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_no = when(col("feed_id").isNotNull(), dense_rank().over(latest_first)).cast(
        "bigint"
    )
    # Sort first so that a play's deliveries are adjacent and compress to little more than one row in the shuffle.
    ranked = deliveries.sortWithinPartitions(*PLAY_KEY).withColumn(
        "_version_no", version_no
    )
    counts = {
        "n_versions": zeroifnull(F.max("_version_no").over(play_window)),
        "n_deliveries": count("*").over(play_window),
    }
    return last_per_key(
        ranked.withColumns(counts).drop("_version_no"), PLAY_KEY, ["feed_id"]
    )


def _rank_and_count_two_scans(deliveries: DataFrame) -> DataFrame:
    """Deduplicate, counting in a second scan of three narrow columns so each task shuffles one full row per play."""
    counts = deliveries.groupBy(*PLAY_KEY).agg(
        count_distinct("feed_id").alias("n_versions"), count("*").alias("n_deliveries")
    )
    return last_per_key(deliveries, PLAY_KEY, ["feed_id"]).join(
        counts.hint("merge"), list(PLAY_KEY)
    )


def explode_player_ids(
    plays: DataFrame, id_columns: Sequence[str] = BALL_HANDLER_COLUMNS
) -> DataFrame:
    """Explode each play into one row per distinct non-null `player_id` in `id_columns`."""
    # Nulling duplicates column by column is much cheaper than the hash set that `array_distinct` builds per row.
    distinct_ids = [
        reduce(nullif, id_columns[:i], col(name)) for i, name in enumerate(id_columns)
    ]
    return drop_null_keys(
        plays.withColumn("player_id", explode(array(*distinct_ids))), ["player_id"]
    )
