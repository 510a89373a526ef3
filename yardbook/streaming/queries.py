"""Run streaming jobs over all available input in a data folder and return their final tables.

Pass `path` to persist a job's table and checkpoint there, so that the next call processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardbook.scratch import new_folder
from yardbook.sources.feeds import DataFolder
from yardbook.streaming import alerts, players, plays


def stream_land_plays(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Ingest the play feed, storing each message exactly once."""
    feed = DataFolder(spark, data_dir).stream("plays")
    return plays.land(feed, path or new_folder(spark, "live_plays")).catch_up()


def stream_player_game_stats(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Update player-game statistics incrementally as plays arrive."""
    feed = DataFolder(spark, data_dir).stream("plays")
    return plays.player_game_stats(
        feed, path or new_folder(spark, "live_player_games")
    ).catch_up()


def stream_corrected_team_yards(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Aggregate team yardage per game, counting only the latest version of each play."""
    feed = DataFolder(spark, data_dir).stream("plays")
    return plays.corrected_team_yards(
        feed, path or new_folder(spark, "live_team_yards")
    ).catch_up()


def stream_feed_delays(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Measure the play feed's volume and latency per hour of event time."""
    feed = DataFolder(spark, data_dir).stream("plays")
    return plays.feed_delays(
        feed, path or new_folder(spark, "live_feed_delays")
    ).catch_up()


def stream_game_sessions(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Sessionize each game's plays to expose halftime, delays and gaps in the feed."""
    feed = DataFolder(spark, data_dir).stream("plays")
    return plays.game_sessions(
        feed, path or new_folder(spark, "live_game_sessions")
    ).catch_up()


def stream_current_players(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Maintain one current record per player as roster entries arrive."""
    feed = DataFolder(spark, data_dir).stream("rosters")
    return players.current_players(
        feed, path or new_folder(spark, "live_players")
    ).catch_up()


def stream_injury_status(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Maintain each player's latest injury status, handling out-of-order reports."""
    feed = DataFolder(spark, data_dir).stream("injuries")
    return players.injury_status(
        feed, path or new_folder(spark, "live_injury_status")
    ).catch_up()


def stream_ruled_out_alerts(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Emit alerts for plays involving a player recently ruled out in the injury feed."""
    data = DataFolder(spark, data_dir)
    feeds = data.stream("plays"), data.stream("injuries")
    return alerts.ruled_out(*feeds, path or new_folder(spark, "live_alerts")).catch_up()
