"""Streaming jobs for player data. Results do not depend on arrival order, batch boundaries or restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, unix_micros

from yardbook.functions.text import full_name, nulls_last_sort_keys
from yardbook.operators.columns import drop_null_keys
from yardbook.operators.rosters import PLAYER_COLUMNS
from yardbook.operators.rows import last_per_key
from yardbook.streaming.runner import (
    StreamingJob,
    start_aggregation_job,
    start_two_level_aggregation_job,
)
from yardbook.warehouse.staging import with_text_defaults
from yardbook.warehouse.tables import STG_PLAYERS


def current_players(rosters: DataFrame, path: str) -> StreamingJob:
    """Maintain the latest distinct record per player, ordered by season and then by each record's minimum `row_id`.

    A late-arriving row can lower a record's minimum `row_id`, so all distinct records are kept in state.
    """
    dedup_cols = [*PLAYER_COLUMNS, "season"]

    def get_latest_records(deduped_df: DataFrame) -> DataFrame:
        latest_df = last_per_key(deduped_df, ["player_id"], ["season", "row_id"])
        players_df = with_text_defaults(latest_df.withColumn("full_name", full_name()))
        return players_df.select(*STG_PLAYERS.columns, "season", "row_id")

    return start_two_level_aggregation_job(
        drop_null_keys(rosters, ["player_id"]).select(*dedup_cols, "row_id"),
        ["player_id"],
        path,
        combine=lambda df: df.groupBy(*dedup_cols).agg(F.min("row_id").alias("row_id")),
        finish=get_latest_records,
    )


def injury_status(reports: DataFrame, path: str) -> StreamingJob:
    """Maintain each player's latest injury report. A late-arriving older report only increments the count."""
    newest_first = struct(
        -unix_micros("reported_at"),
        *nulls_last_sort_keys("status", "injury_type"),
        "reported_at",
    )
    latest_reports_df = (
        drop_null_keys(reports, ["player_id", "reported_at"])
        .groupBy("player_id")
        .agg(F.min(newest_first).alias("report"), count("*").alias("n_reports"))
        .select(
            "player_id",
            "report.reported_at",
            "report.status",
            "report.injury_type",
            "n_reports",
        )
    )
    return start_aggregation_job(latest_reports_df, ["player_id"], path)
