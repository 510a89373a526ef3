"""Transform a season's raw feeds into the three curated datasets."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from yardbook.errors import MissingInputError
from yardbook.operators.columns import absent_columns, select_available
from yardbook.operators.player_stats import (
    required_play_columns,
    player_game_stats,
    with_date_key,
)
from yardbook.operators.rosters import PLAYER_COLUMNS, player_dimension
from yardbook.scratch import new_folder
from yardbook.session import run_concurrently, create_literal_df
from yardbook.sources.feeds import DataFolder
from yardbook.sources.seasons import SeasonStore

log = logging.getLogger(__name__)

CURRENT_SEASON = 2025
INJURY_COLUMNS = ("player_id", "season", "week", "injury_type", "status")
WRITTEN = "written"
MISSING = "missing"
FAILED = "failed"


def curate_player_games(plays: DataFrame) -> DataFrame:
    """Aggregate plays into player-game statistics and add each game's date key."""
    return with_date_key(player_game_stats(plays), plays)


def curate_injuries(reports: DataFrame) -> DataFrame:
    """Select whichever of the five injury report columns exist, without changing values or deduplicating."""
    return select_available(reports, INJURY_COLUMNS)


@dataclass(frozen=True)
class CurationSpec:
    """The source feed, input columns and transformation for a curated dataset."""

    dataset: str
    feed: str
    columns: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]


CURATION_SPECS = (
    CurationSpec("players", "rosters", PLAYER_COLUMNS, player_dimension),
    CurationSpec(
        "player_game", "plays", tuple(required_play_columns()), curate_player_games
    ),
    CurationSpec("injuries", "injuries", INJURY_COLUMNS, curate_injuries),
)


@dataclass(frozen=True)
class CurationResult:
    """The result of curating one dataset. Unless the status is `WRITTEN`, any previous version is left in place."""

    dataset: str
    status: str
    location: str | None = None
    n_rows: int | None = None
    absent_columns: tuple[str, ...] = ()
    error: Exception | None = None


def transform_season(
    raw: SeasonStore | DataFolder, curated: SeasonStore, season: int = CURRENT_SEASON
) -> list[CurationResult]:
    """Overwrite the season's curated datasets. A missing input or failure in one does not stop the others."""
    return run_concurrently(
        curated.spark,
        (partial(_curate, spec, raw, curated, season) for spec in CURATION_SPECS),
    )


def transform_seasons(
    raw: SeasonStore | DataFolder, curated: SeasonStore, seasons: Sequence[int]
) -> dict[int, list[CurationResult]]:
    """Transform multiple seasons concurrently."""
    tasks = (partial(transform_season, raw, curated, season) for season in seasons)
    return dict(zip(seasons, run_concurrently(curated.spark, tasks)))


def build_curation_report(
    spark: SparkSession, results_by_season: Mapping[int, Sequence[CurationResult]]
) -> DataFrame:
    """Summarize the results of `transform_seasons` as one row per season and dataset."""
    rows = [
        (
            season,
            result.dataset,
            result.status,
            result.n_rows,
            ",".join(result.absent_columns) or None,
        )
        for season, results in results_by_season.items()
        for result in results
    ]
    return create_literal_df(
        spark,
        rows,
        "season int, dataset string, status string, n_rows bigint, missing_column string",
    )


def build_curated_season(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON
) -> SeasonStore:
    """Build a new curated zone in the shared scratch directory from one season of a data folder's feeds."""
    curated = SeasonStore(spark, new_folder(spark, "curated"))
    transform_season(DataFolder(spark, data_dir), curated, season)
    return curated


def _curate(
    curation: CurationSpec,
    raw: SeasonStore | DataFolder,
    curated: SeasonStore,
    season: int,
) -> CurationResult:
    missing_columns = ()
    try:
        source_df = raw.read_season(curation.feed, season)
        missing_columns = tuple(absent_columns(source_df, curation.columns))
        observation = Observation()
        curated_df = curation.build(source_df).observe(
            observation, count("*").alias("n_rows")
        )
        location = curated.write_season(curation.dataset, season, curated_df)
    except MissingInputError as error:
        log.warning("skipping %s of %d: %s", curation.dataset, season, error)
        return CurationResult(curation.dataset, MISSING, error=error)
    except Exception as error:
        log.warning("could not make %s of %d: %s", curation.dataset, season, error)
        return CurationResult(
            curation.dataset, FAILED, absent_columns=missing_columns, error=error
        )
    n_rows = observation.get["n_rows"]
    log.info("wrote %d rows of %s to %s", n_rows, curation.dataset, location)
    return CurationResult(curation.dataset, WRITTEN, location, n_rows, missing_columns)
