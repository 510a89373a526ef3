"""Reports on injuries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    lit,
    row_number,
    struct,
    unix_micros,
    weekday,
    when,
)

from yardbook.functions.dates import micros, to_utc_date
from yardbook.functions.numbers import add_counts
from yardbook.functions.text import normalize_label, nulls_last_sort_keys
from yardbook.operators import running
from yardbook.operators.columns import drop_null_keys
from yardbook.operators.plays import explode_player_ids
from yardbook.operators.rows import replicate_rows, union_by_name
from yardbook.operators.skew import lookup_join
from yardbook.scratch import materialize

# Ordered from most to least severe.
STATUSES = ("out", "doubtful", "questionable")


def build_injury_history(
    stored_injuries: DataFrame, player_id: str | None = None, season: int | None = None
) -> DataFrame:
    """Number each player's reports in season and week order, optionally filtered by player and season.

    Duplicate rows are collapsed before numbering and expanded afterwards, so they do not enlarge the window.
    """
    reports = drop_null_keys(stored_injuries, ["player_id"])
    if player_id is not None:
        reports = reports.filter(col("player_id") == player_id)
    if season is not None:
        reports = reports.filter(col("season") == season)
    sort_columns = ("season", "week", "created_at", "injury_type", "status")
    report_counts = running.with_running_aggregates(
        reports.groupBy("player_id", *sort_columns).count(),
        ["player_id"],
        [asc_nulls_last(name) for name in sort_columns],
        {"through": running.total("count")},
        weigh_by=reports,
    )
    return replicate_rows(
        report_counts.withColumn("before", col("through") - col("count")), "count"
    ).select(
        "player_id",
        (col("before") + col("copy_no")).cast("int").alias("report_no"),
        "season",
        "week",
        "injury_type",
        "status",
        "created_at",
    )


def find_injury_spells(stored_injuries: DataFrame) -> DataFrame:
    """Find runs of consecutive weeks in which a player was reported with the same injury.

    Reports are first aggregated to one row per week, which bounds each window partition by the season length.
    """
    injury_key = ["player_id", "season", "injury_type"]
    injury_weeks = (
        drop_null_keys(stored_injuries, [*injury_key, "week"])
        .withColumns({name: col(name).cast("int") for name in ("season", "week")})
        .withColumn("injury_type", normalize_label("injury_type"))
        .groupBy(*injury_key, "week")
        .agg(bool_or(normalize_label("status") == "out").alias("ruled_out"))
    )
    spell_id = col("week") - row_number().over(
        Window.partitionBy(*injury_key).orderBy("week")
    )
    return (
        injury_weeks.withColumn("run", spell_id)
        .groupBy(*injury_key, "run")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            count("*").alias("n_weeks"),
            count_if("ruled_out").alias("weeks_out"),
        )
        .drop("run")
    )


def build_weekly_report(reports: DataFrame) -> DataFrame:
    """Count players by their latest status per team and UTC week. Timestamp ties go to the most severe status."""
    report_date = to_utc_date("reported_at")
    severity_rank = coalesce(
        *(
            when(normalize_label("status") == name, rank)
            for rank, name in enumerate(STATUSES)
        )
    )
    sort_key = struct(
        -unix_micros("reported_at"),
        coalesce(severity_rank, lit(len(STATUSES))).alias("status_no"),
    )
    return (
        drop_null_keys(reports, ["player_id", "team_id", "reported_at"])
        .groupBy(
            "team_id",
            date_sub(report_date, weekday(report_date)).alias("week_start"),
            "player_id",
        )
        .agg(F.min(sort_key)["status_no"].alias("status_no"))
        .groupBy("team_id", "week_start")
        .agg(
            *(
                count_if(col("status_no") == rank).alias(f"n_{name}")
                for rank, name in enumerate([*STATUSES, "other"])
            )
        )
    )


def status_at_kickoff(
    plays: DataFrame, reports: DataFrame, valid_for: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Return the latest report still valid at kickoff, if any, for each player appearing in a game.

    This as-of join unions games and reports into one timeline per player and forward-fills the latest
    report, avoiding a many-to-many join between a player's games and reports.
    """
    valid_plays = drop_null_keys(plays, ["game_id"])
    kickoffs = valid_plays.groupBy("game_id").agg(F.min("played_at").alias("at"))
    appearances = lookup_join(
        explode_player_ids(valid_plays).select("game_id", "player_id").distinct(),
        kickoffs,
        ["game_id"],
    )
    report_struct = struct(
        *nulls_last_sort_keys("status", "injury_type"), "reported_at"
    )
    deduplicated_reports = (
        drop_null_keys(reports, ["player_id", "reported_at"])
        .groupBy("player_id", col("reported_at").alias("at"))
        .agg(F.min(report_struct).alias("report"))
    )
    timeline = running.with_running_aggregates(
        materialize(union_by_name([appearances, deduplicated_reports])),
        ["player_id"],
        [asc_nulls_first("at"), asc_nulls_first("game_id")],
        {"latest": running.last_non_null("report")},
    )
    valid_report = when(
        unix_micros("at") - unix_micros("latest.reported_at") <= micros(valid_for),
        col("latest"),
    )
    return drop_null_keys(timeline, ["game_id"]).select(
        "game_id",
        "player_id",
        col("at").alias("kickoff_at"),
        *(
            valid_report[name].alias(name)
            for name in ("reported_at", "status", "injury_type")
        ),
    )


def compute_injury_impact(
    stored_injuries: DataFrame, player_games: DataFrame, games: DataFrame
) -> DataFrame:
    """Compute how often listed players played that week, and their yards versus baseline, per injury and status.

    The baseline is a player's mean yards per game over that season's weeks with no report; cases without a
    baseline are excluded. Reports and player-games are aggregated by week first to avoid a many-to-many join.
    """
    season_key = ["player_id", "season"]
    week_key = ["player_id", "season", "week"]
    injury_key = ["injury_type", "status"]
    cases = (
        drop_null_keys(stored_injuries, week_key)
        .select(*week_key, *(normalize_label(name).alias(name) for name in injury_key))
        .distinct()
    )
    weekly_stats = materialize(
        player_games.join(drop_null_keys(games, ["season", "week"]), "game_id")
        .groupBy(*week_key)
        .agg(
            count("*").alias("n_lines"),
            F.sum(add_counts("pass_yards", "rush_yards", "rec_yards")).alias("yards"),
        )
    )
    healthy_weeks = weekly_stats.join(
        cases.select(*week_key).distinct(), week_key, "left_anti"
    )
    baselines = healthy_weeks.groupBy(*season_key).agg(
        (F.sum("yards") / F.sum("n_lines")).alias("norm")
    )
    return (
        lookup_join(
            lookup_join(cases, baselines, season_key, "inner"), weekly_stats, week_key
        )
        .groupBy(*injury_key)
        .agg(
            count("*").alias("n_cases"),
            count("n_lines").alias("n_played"),
            avg(col("yards") / col("n_lines")).alias("mean_yards"),
            avg(when(col("n_lines").isNotNull(), col("norm"))).alias("norm_yards"),
        )
    )
