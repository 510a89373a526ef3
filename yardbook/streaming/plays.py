"""Streaming jobs on the play feed. Their results do not depend on arrival order, batch boundaries or restarts."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros, window

from yardbook.functions.dates import micros, period_index
from yardbook.functions.numbers import zero_if_missing
from yardbook.operators import player_stats
from yardbook.operators.columns import drop_null_keys
from yardbook.operators.plays import PLAY_KEY, get_latest_plays
from yardbook.sources.raw import streamed_plays_folder
from yardbook.streaming.runner import (
    StreamingJob,
    start_aggregation_job,
    start_two_level_aggregation_job,
)


def land(plays: DataFrame, path: str, into: str | None = None) -> StreamingJob:
    """Ingest plays partitioned by season, deduplicating redelivered messages however late they arrive.

    Plays are written next to the job's checkpoint by default. Set `into` to a raw zone's `stream_path`
    to make them available to the batch jobs.
    """
    spark = plays.sparkSession
    sink = streamed_plays_folder(spark, into or f"{path}/table", plays.schema)
    return StreamingJob(
        spark,
        path,
        plays.writeStream.foreachBatch(lambda batch, _: sink.append(batch)),
        sink.read,
    )


def player_game_stats(plays: DataFrame, path: str) -> StreamingJob:
    """Maintain player-game statistics using the same aggregation as the batch job."""
    return start_aggregation_job(
        player_stats.player_game_stats(plays), player_stats.PLAYER_GAME_KEY, path
    )


def feed_delays(
    plays: DataFrame, path: str, late_after: timedelta = timedelta(hours=1)
) -> StreamingJob:
    """Maintain play counts and arrival delays, in seconds, per UTC hour of event time."""
    delay_micros = unix_micros("received_at") - unix_micros("played_at")
    micros_per_second = micros(timedelta(seconds=1))
    hourly_stats = plays.groupBy(
        window("played_at", "1 hour")["start"].alias("window_start")
    ).agg(
        count("*").alias("n_rows"),
        count_if(delay_micros > micros(late_after)).alias("n_late"),
        (
            F.sum(delay_micros.cast("decimal(20,0)")).cast("double")
            / count("*")
            / micros_per_second
        ).alias("mean_delay"),
        (F.max(delay_micros) / micros_per_second).alias("max_delay"),
    )
    return start_aggregation_job(hourly_stats, ["window_start"], path)


def corrected_team_yards(plays: DataFrame, path: str) -> StreamingJob:
    """Maintain each team's yards per game, counting only the latest version of each play."""
    yard_columns = ("passing_yards", "rushing_yards")
    value_columns = ["feed_id", "posteam_id", *yard_columns]

    def aggregate_team_totals(latest_plays: DataFrame) -> DataFrame:
        sums = (F.sum(zero_if_missing(name)).alias(name) for name in yard_columns)
        return latest_plays.groupBy("game_id", "posteam_id").agg(
            count("*").alias("n_plays"), *sums
        )

    job = start_two_level_aggregation_job(
        drop_null_keys(plays, PLAY_KEY).select(*PLAY_KEY, *value_columns),
        ["game_id"],
        path,
        combine=lambda versions: get_latest_plays(versions, value_columns),
        finish=aggregate_team_totals,
    )
    # Null-team rows are stored and only filtered on read, so they overwrite the stale totals of a game
    # that has no other rows left after corrections.
    return replace(job, read=lambda: drop_null_keys(job.read(), ["posteam_id"]))


def game_sessions(
    plays: DataFrame, path: str, longest_gap: timedelta = timedelta(seconds=600)
) -> StreamingJob:
    """Sessionize each game's plays, splitting on gaps over `longest_gap`. A late row may merge two sessions."""

    def aggregate_intervals(intervals: DataFrame, group_column: str) -> DataFrame:
        bounds = (
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
        return (
            intervals.groupBy("game_id", group_column)
            .agg(*bounds, F.sum("n_rows").alias("n_rows"))
            .drop(group_column)
        )

    def aggregate_by_period(batch: DataFrame) -> DataFrame:
        """Pre-aggregate to one interval per period of length `longest_gap`, which cannot contain a session break."""
        event_time = col("played_at")
        interval_columns = {
            "first_at": event_time,
            "last_at": event_time,
            "n_rows": lit(1),
            "period": period_index(event_time, longest_gap),
        }
        return aggregate_intervals(batch.withColumns(interval_columns), "period")

    def merge_into_sessions(intervals: DataFrame) -> DataFrame:
        game_window = Window.partitionBy("game_id").orderBy("first_at", "last_at")
        previous_end = F.max("last_at").over(
            game_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_break = unix_micros("first_at") - unix_micros(previous_end) > micros(
            longest_gap
        )
        sessionized = intervals.withColumn("is_break", is_break).withColumn(
            "session", count_if("is_break").over(game_window)
        )
        return aggregate_intervals(sessionized, "session")

    play_times = drop_null_keys(
        plays.select("game_id", "played_at"), ["game_id", "played_at"]
    )
    return start_two_level_aggregation_job(
        play_times,
        ["game_id"],
        path,
        condense=aggregate_by_period,
        combine=merge_into_sessions,
    )
