"""Alerts from joining the play feed with the injury feed, regardless of arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, unix_micros

from yardbook.functions.dates import micros, period_index
from yardbook.functions.text import normalize_label
from yardbook.operators.columns import drop_null_keys
from yardbook.operators.plays import explode_player_ids
from yardbook.operators.rows import union_by_name
from yardbook.operators.skew import salted_join
from yardbook.session import create_empty_df
from yardbook.sources.appends import N_RANGES, AppendFolder, range_bucket
from yardbook.streaming.runner import StreamingJob

_PLAYER_PLAY_COLUMNS = ["feed_id", "player_id", "game_id", "played_at"]
_INJURY_REPORT_COLUMNS = ["player_id", "reported_at"]
_ALERT_COLUMNS = ["feed_id", "player_id", "reported_at", "game_id", "played_at"]


def ruled_out(
    plays: DataFrame,
    reports: DataFrame,
    path: str,
    valid_for: timedelta = timedelta(hours=144),
) -> StreamingJob:
    """Append deduplicated alerts for plays involving a player reported as out within the preceding `valid_for`.

    Relevant rows from both feeds are stored on arrival, partitioned into periods of length `valid_for`.
    Each micro-batch's plays and reports are joined to the other feed's rows from the same and one adjacent period.
    """
    spark = plays.sparkSession
    player_plays_df = explode_player_ids(drop_null_keys(plays, ["played_at"])).select(
        *_PLAYER_PLAY_COLUMNS
    )
    out_reports_df = drop_null_keys(
        reports.filter(normalize_label("status") == "out"), _INJURY_REPORT_COLUMNS
    ).select(*_INJURY_REPORT_COLUMNS)
    events_df = union_by_name([player_plays_df, out_reports_df])

    def build_store(
        name: str, columns: list[str], key: list[str], timestamp_col: str
    ) -> AppendFolder:
        schema = create_empty_df(spark, events_df.schema).select(*columns).schema
        return AppendFolder(
            spark,
            f"{path}/{name}",
            schema,
            key,
            {"period": range_bucket(period_index(timestamp_col, valid_for))},
        )

    play_store = build_store(
        "mentions", _PLAYER_PLAY_COLUMNS, ["feed_id", "player_id"], "played_at"
    )
    report_store = build_store(
        "rulings", _INJURY_REPORT_COLUMNS, _INJURY_REPORT_COLUMNS, "reported_at"
    )
    alert_store = build_store(
        "table", _ALERT_COLUMNS, ["feed_id", *_INJURY_REPORT_COLUMNS], "played_at"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_plays_df = drop_null_keys(batch_df, ["played_at"]).select(
            *_PLAYER_PLAY_COLUMNS
        )
        new_reports_df = (
            drop_null_keys(batch_df, ["reported_at"])
            .select(*_INJURY_REPORT_COLUMNS)
            .distinct()
        )
        stored_plays_df = play_store.read_parts(
            _with_adjacent_periods(report_store.append(new_reports_df), 1)
        )
        stored_reports_df = report_store.read_parts(
            _with_adjacent_periods(play_store.append(new_plays_df), -1)
        )
        alerts_df = _join_plays_to_reports(
            new_plays_df, stored_reports_df, valid_for
        ).unionByName(
            _join_plays_to_reports(stored_plays_df, new_reports_df, valid_for)
        )
        try:
            alert_store.append(alerts_df.persist())
        finally:
            alerts_df.unpersist()

    return StreamingJob(
        spark, path, events_df.writeStream.foreachBatch(process_batch), alert_store.read
    )


def _with_adjacent_periods(periods: list[tuple[int]], offset: int) -> list[tuple[int]]:
    return [*periods, *(((period + offset) % N_RANGES,) for (period,) in periods)]


def _join_plays_to_reports(
    player_plays_df: DataFrame, reports_df: DataFrame, valid_for: timedelta
) -> DataFrame:
    """Range-join plays to reports, exploding each report into the two periods it spans and salting to avoid skew."""
    period = period_index("reported_at", valid_for)
    micros_since_report = unix_micros("played_at") - unix_micros("reported_at")
    joined_df = salted_join(
        player_plays_df.withColumn("period", period_index("played_at", valid_for)),
        reports_df.withColumn("period", explode(array(period, period + 1))),
        ["player_id", "period"],
        salt="feed_id",
        how="inner",
    )
    return joined_df.filter(micros_since_report.between(0, micros(valid_for))).select(
        *_ALERT_COLUMNS
    )
