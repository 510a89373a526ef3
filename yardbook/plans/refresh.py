"""Keep player-game statistics up to date by recomputing only the games whose plays have changed."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from hashlib import sha256
from urllib.parse import urlparse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_set,
    lit,
    timestamp_micros,
    unix_micros,
)

from yardbook.functions.dates import EPOCH, to_utc, micros
from yardbook.operators.columns import drop_null_keys
from yardbook.operators.player_stats import player_game_stats
from yardbook.operators.rows import union_by_name
from yardbook.operators.skew import lookup_join
from yardbook.scratch import materialize
from yardbook.sources.seasons import SeasonStore
from yardbook.sources.table import Table
from yardbook.warehouse.spec import season_partition_expr


def build_player_games(table: Table, plays: DataFrame, watermark: datetime) -> None:
    """Rebuild the table from plays received before `watermark`, and store the watermark for incremental refreshes."""
    watermark = to_utc(watermark)
    stats = _lines(
        plays.filter(col("received_at") < lit(watermark)), table.current().number + 1
    )
    table.replace(
        stats, season_partition_expr(), cut_off_micros=micros(watermark - EPOCH)
    )


def refresh_from_raw(table: Table, raw_store: SeasonStore) -> DataFrame:
    """Refresh from the raw zone. Seasons whose input files have changed are recomputed regardless of the watermark."""
    plays_by_season = raw_store.read_each_season("plays")
    fingerprints = {
        season: _hash_input_paths(df) for season, df in plays_by_season.items()
    }
    return refresh_player_games(
        table, union_by_name(plays_by_season.values()), fingerprints
    )


def refresh_player_games(
    table: Table, plays: DataFrame, fingerprints: Mapping[int, str] | None = None
) -> DataFrame:
    """Recompute each affected game from all its plays, or delete its rows if no plays remain.

    A game is affected if it has a play received at or after the stored watermark. `fingerprints` maps
    each season to a fingerprint of its source; if one differs from the previous run's, every game that
    has or had plays in that season is also affected.

    Only season partitions with affected games are rewritten. The fingerprints and the new watermark, just after
    the latest `received_at`, are committed atomically with the data, so a failed run leaves the table unchanged.
    Returns the whole table, with `refreshed` true on the rows that this run computed.
    """
    snapshot = table.current()
    watermark = snapshot.properties.get("cut_off_micros")
    old_fingerprints = snapshot.properties.get("editions", {})
    new_fingerprints = (
        old_fingerprints
        if fingerprints is None
        else {str(season): fingerprint for season, fingerprint in fingerprints.items()}
    )
    changed_seasons = [
        int(season)
        for season in old_fingerprints | new_fingerprints
        if old_fingerprints.get(season) != new_fingerprints.get(season)
    ]

    is_new = (
        lit(True)
        if watermark is None
        else col("received_at") >= timestamp_micros(lit(watermark))
    )
    changes = plays.filter(
        is_new | col("season").try_cast("int").isin(changed_seasons)
    ).select("game_id", "received_at")
    if changed_seasons and snapshot.number:
        # Rows with null `seasons` may have come from any season, so treat them as stale.
        is_stale = col("seasons").isNull() | arrays_overlap(
            "seasons", lit(changed_seasons)
        )
        stale_stats = table.scan(snapshot.segments, _lines(plays, 0).schema).filter(
            is_stale
        )
        changes = union_by_name([changes, stale_stats.select("game_id")])
    max_received_at = F.max(unix_micros("received_at")).alias("arrived")
    affected_games = materialize(
        drop_null_keys(changes, ["game_id"]).groupBy("game_id").agg(max_received_at)
    )
    affected_partitions = (
        affected_games.groupBy(season_partition_expr().alias("part"))
        .agg(
            F.min("game_id").alias("first"),
            F.max("game_id").alias("last"),
            F.max("arrived").alias("arrived"),
        )
        .collect()
    )

    # Filter on each season's range of affected game IDs so the scan can skip files from other weeks.
    in_range = reduce(
        operator.or_,
        (col("game_id").between(row.first, row.last) for row in affected_partitions),
        lit(False),
    )
    updated_stats = _lines(
        lookup_join(plays.filter(in_range), affected_games, ["game_id"], "left_semi"),
        snapshot.number + 1,
    )

    unchanged_segments = snapshot.segments_outside(
        {row.part for row in affected_partitions}
    )
    existing_stats = table.scan(
        (segment for segment in snapshot.segments if segment not in unchanged_segments),
        updated_stats.schema,
    )
    new_segments = table.write(
        lookup_join(
            existing_stats, affected_games, ["game_id"], "left_anti"
        ).unionByName(updated_stats),
        season_partition_expr(),
    )
    watermark_candidates = [
        row.arrived + 1 for row in affected_partitions if row.arrived is not None
    ] + [watermark] * (watermark is not None)
    properties = {
        "cut_off_micros": max(watermark_candidates, default=None),
        "editions": new_fingerprints,
    }
    table.publish(
        snapshot.successor(
            updated_stats.schema, [*unchanged_segments, *new_segments], **properties
        )
    )
    return (
        table.read()
        .withColumn("refreshed", col("run_no") == snapshot.number + 1)
        .drop("run_no", "seasons")
    )


def _lines(plays: DataFrame, run_no: int) -> DataFrame:
    seasons = collect_set(col("season").try_cast("int")).alias("seasons")
    return player_game_stats(plays, seasons).withColumn("run_no", lit(run_no))


def _hash_input_paths(df: DataFrame) -> str:
    return sha256(
        "\n".join(sorted(urlparse(file).path for file in df.inputFiles())).encode()
    ).hexdigest()
