"""Definitions of the eleven star schema tables: columns, types, length limits and defaults."""

from __future__ import annotations

from yardbook.warehouse.spec import CREATED_AT, UPDATED_AT, Field, TableSpec

# Staging column names of the thirteen player-game measures.
STAGED_MEASURES = (
    "pass_attempts",
    "completions",
    "pass_yards",
    "pass_tds",
    "interception",
    "rush_attempts",
    "rush_yards",
    "rush_tds",
    "receptions",
    "rec_yards",
    "rec_tds",
    "total_tds",
    "fumbles",
)
STAGING_TO_FACT_COLUMNS = {"completions": "pass_completions"}
MEASURES = tuple(STAGING_TO_FACT_COLUMNS.get(name, name) for name in STAGED_MEASURES)

_GAME_ID_FIELD = Field("game_id", "string", 20)
_PLAYER_ID_FIELD = Field("player_id", "string", 20)
_CREATED_AT_FIELD = Field(CREATED_AT, "timestamp")
_AUDIT_FIELDS = (_CREATED_AT_FIELD, Field(UPDATED_AT, "timestamp"))
_MATCHUP_FIELDS = (
    Field("team_id", "bigint"),
    Field("opponent_team_id", "bigint"),
    Field("date_key", "int"),
)
_PLAYER_FIELDS = (
    _PLAYER_ID_FIELD,
    Field("first_name", "string", 100),
    Field("last_name", "string", 100),
    Field("full_name", "string", 200),
    Field("position", "string", 10),
    Field("birth_date", "date"),
)
_INJURY_REPORT_FIELDS = (
    _PLAYER_ID_FIELD,
    Field("season", "smallint"),
    Field("week", "tinyint"),
    Field("injury_type", "string", 100),
    Field("status", "string", 50),
)

DIM_DATE = TableSpec(
    "dim_date",
    key=("date_key",),
    fields=(
        Field("date_key", "int"),
        Field("date", "date"),
        Field("year", "smallint"),
        Field("month", "tinyint"),
        Field("day", "tinyint"),
        Field("weekday", "tinyint"),
        Field("is_weekend", "tinyint"),
        Field("season", "string", 10),
        Field("is_playoffs", "tinyint"),
    ),
)

DIM_TEAM = TableSpec(
    "dim_team",
    key=("team_id",),
    fields=(
        Field("team_id", "bigint"),
        Field("team_name", "string", 100),
        Field("city", "string", 100),
        Field("abbreviation", "string", 10),
        Field("conference", "string", 10),
        Field("division", "string", 50),
        Field("active", "tinyint", default=1),
    ),
)

DIM_PLAYER = TableSpec(
    "dim_player",
    key=("player_id",),
    fields=(
        *_PLAYER_FIELDS,
        Field("height_cm", "int"),
        Field("weight_kg", "int"),
        Field("active", "tinyint", default=1),
        Field("current_team_id", "bigint"),
        *_AUDIT_FIELDS,
    ),
)

DIM_GAME = TableSpec(
    "dim_game",
    key=("game_id",),
    fields=(
        _GAME_ID_FIELD,
        Field("season", "smallint"),
        Field("week", "tinyint"),
        Field("game_date", "date"),
        Field("home_team_id", "bigint"),
        Field("away_team_id", "bigint"),
        Field("home_score", "int"),
        Field("away_score", "int"),
        Field("status", "string", 50),
        Field("venue", "string", 128),
        _CREATED_AT_FIELD,
    ),
)

FACT_TEAM_GAME = TableSpec(
    "fact_team_game",
    key=("game_id", "team_id"),
    filed_by_season=True,
    fields=(
        _GAME_ID_FIELD,
        *_MATCHUP_FIELDS,
        Field("total_yards", "bigint"),
        Field("passing_yards", "bigint"),
        Field("rushing_yards", "bigint"),
        Field("points_scored", "int"),
        Field("points_allowed", "int"),
        Field("turnovers", "bigint"),
        Field("time_of_possession_sec", "bigint"),
        Field("win_flag", "tinyint"),
        *_AUDIT_FIELDS,
    ),
)

FACT_PLAYER_GAME = TableSpec(
    "fact_player_game",
    key=("game_id", "player_id"),
    filed_by_season=True,
    fields=(
        _GAME_ID_FIELD,
        _PLAYER_ID_FIELD,
        *_MATCHUP_FIELDS,
        *(Field(name, "int", default=0) for name in ("snaps", *MEASURES)),
        Field("fantasy_points", "decimal(6,2)", default=0),
        *_AUDIT_FIELDS,
    ),
)

FACT_PLAYER_INJURY = TableSpec(
    "fact_player_injury", fields=(*_INJURY_REPORT_FIELDS, _CREATED_AT_FIELD)
)

STG_PLAYERS = TableSpec("stg_players", fields=_PLAYER_FIELDS)

STG_PLAYER_GAME = TableSpec(
    "stg_player_game",
    fields=(
        _GAME_ID_FIELD,
        _PLAYER_ID_FIELD,
        *(Field(name, "int", default=0) for name in STAGED_MEASURES),
    ),
)

STG_INJURIES = TableSpec("stg_injuries", fields=_INJURY_REPORT_FIELDS)

META_RUN_STATE = TableSpec(
    "meta_run_state",
    key=("job_name",),
    fields=(
        Field("job_name", "string", 100),
        Field("last_run_at", "timestamp_ntz"),
        Field("last_game_date", "date"),
        Field("notes", "string"),
        *_AUDIT_FIELDS,
    ),
)

ALL_TABLES = (
    DIM_DATE,
    DIM_TEAM,
    DIM_PLAYER,
    DIM_GAME,
    FACT_TEAM_GAME,
    FACT_PLAYER_GAME,
    FACT_PLAYER_INJURY,
    STG_PLAYERS,
    STG_PLAYER_GAME,
    STG_INJURIES,
    META_RUN_STATE,
)

STAGING_TABLES = (STG_PLAYERS, STG_PLAYER_GAME, STG_INJURIES)

# Tables modified by a load, in publish order.
LOADED_TABLES = (DIM_PLAYER, FACT_PLAYER_GAME, FACT_PLAYER_INJURY, META_RUN_STATE)
