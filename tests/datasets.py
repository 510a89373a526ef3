"""Dirty and edge-case test datasets. All data quality issues are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import DATASETS, connect_duckdb, utc

HOT_PLAYER_ID = "P00-0000000"

NON_NULLABLE_COLUMNS = {
    "plays": {"feed_id", "received_at"},
    "rosters": {"row_id"},
    "injuries": {"load_season"},
    "games": {"game_id"},
    "teams": {"team_id"},
    "stat_lines": {"line_id"},
    "stored_players": {"player_id"},
    "stored_player_games": {"game_id", "player_id"},
    "stored_injuries": set(),
    "stored_run_state": {"job_name"},
}

# SQL overrides that skew a third of each dataset's rows. `n` identifies a row; duplicate plays share the same `n`.
HOT_KEY_EXPRESSIONS = {
    "plays": {
        "passer_player_id": f"'{HOT_PLAYER_ID}'",
        "game_id": "'2023_01_SVD00_CQL00'",
        "play_no": "n % 5000",
    },
    "rosters": {"player_id": f"'{HOT_PLAYER_ID}'"},
    "injuries": {"player_id": f"'{HOT_PLAYER_ID}'", "team_id": "1"},
    "games": {"home_team_id": "1"},
    "teams": {"division": "NULL"},
    "stat_lines": {"player_id": f"'{HOT_PLAYER_ID}'", "game_id": "'exhibition'"},
    "stored_player_games": {
        "player_id": f"'{HOT_PLAYER_ID}'",
        "game_id": "left(game_id, 8) || n",
    },
    "stored_injuries": {"player_id": f"'{HOT_PLAYER_ID}'", "injury_type": "'Knee'"},
}

DATASETS_ALLOWING_DUPLICATES = ("plays", "injuries", "stored_injuries")

# Timestamps on the jobs' time window boundaries and one microsecond to either side.
_EDGE_CASE_TIMESTAMPS = [
    start + timedelta(hours=hours, microseconds=offset_us)
    for start in (utc(2025, 6, 24), utc(2025, 12, 1))
    for hours in (0, 1 / 6, 1, 144, 168)
    for offset_us in (-1, 0, 1)
]

# Candidate values for edge-case data, keyed by (column name suffix, type). An empty suffix is the type's fallback.
_VALUES_BY_NAME = {
    ("game_id", "string"): [
        "2023_01",
        "2024_01",
        "2025_01",
        "2025_02",
        "2025_02 ",
        "g",
        "G",
        "é",
        "😀",
        "\uffee",
        "",
    ],
    ("player_id", "string"): [
        "a",
        "A",
        "a ",
        "b",
        "c",
        "d",
        "None",
        "nan",
        "😀",
        "\uffee",
        "",
    ],
    ("offense_players", "string"): ["a;b;c", "a;a;", ";", "", "b; c;d"],
    ("name", "string"): ["Al", " al", "Ál", "Morvanek", ""],
    ("position", "string"): ["QB", "qb", "WR", "UNK", ""],
    ("registry_code", "string"): ["", "", "", "", "", "x", "y"],
    ("status", "string"): ["Out", " out ", "Doubtful", "questionable", ""],
    ("game_type", "string"): ["REG", "REG", "POST", "post"],
    ("play_type", "string"): ["pass", "run", "punt", "field_goal", "Run"],
    ("", "string"): [
        "0",
        "1",
        " 2 ",
        "3",
        "3",
        "4",
        "2.5",
        "-2.5",
        "1e1",
        "300",
        "1d",
        "",
        "2147483647.9",
        "1e30",
    ],
    ("season", "int32"): [2022, 2023, 2024, 2025, 2025, 70_000],
    ("season", "int16"): [1, 3, 300],
    ("date_key", "int32"): [
        20221106,
        20221341,
        20231126,
        20240701,
        20240702,
        7,
        -20240101,
    ],
    ("yards", "int32"): [-(2**31), -1, 0, 5, 2**31 - 1],
    ("score", "int32"): [-(2**31), 0, 3, 3, 2**31 - 1],
    ("yards", "double"): [
        -999.0,
        -0.0,
        0.0,
        0.75,
        99.0,
        100.0,
        999.0,
        1000.0,
        2500.0,
        math.nan,
    ],
    ("", "double"): [1.0, 1.0, 1.0, 0.0, -0.0, 2.0, 75.0, math.nan],
    ("", "date32[day]"): [
        date(2023, 12, 31),
        date(2024, 2, 29),
        date(2024, 3, 2),
        date(2025, 1, 1),
    ],
    ("", "timestamp[us, tz=UTC]"): _EDGE_CASE_TIMESTAMPS,
    ("", "timestamp[us]"): [datetime(2025, 1, 1)],
    ("", "decimal128(6, 2)"): [Decimal(0), Decimal("9999.99")],
}


def write_dirty_copy(source: str, target: Path) -> str:
    """Write a copy with nulls in every nullable column, plus NaNs, fractional values, duplicates and hot keys."""
    with connect_duckdb(source) as db:
        for name in DATASETS:
            columns = [
                _dirty_column_sql(name, column, data_type)
                for column, data_type, *_ in db.sql(f"DESCRIBE {name}").fetchall()
            ]
            row_id_expr = "feed_id" if name == "plays" else "row_number() OVER ()"
            db.execute(
                f"CREATE OR REPLACE TABLE numbered AS SELECT *, {row_id_expr} AS n FROM {name}"
            )
            if name in DATASETS_ALLOWING_DUPLICATES:
                db.execute("INSERT INTO numbered FROM numbered WHERE n % 10 = 1")
            db.sql(f"SELECT {', '.join(columns)} FROM numbered").write_parquet(
                str(target / f"{name}.parquet")
            )
    return str(target)


def write_empty_copy(source: str, target: Path) -> str:
    """Write a schema-only copy of each dataset."""
    with connect_duckdb(source) as db:
        for name in DATASETS:
            db.sql(f"SELECT * FROM {name} LIMIT 0").write_parquet(
                str(target / f"{name}.parquet")
            )
    return str(target)


def write_edge_case_data(
    source: str, target: Path, seed: int = 0, n_rows: int = 300
) -> str:
    """Write random rows with the sample's schema, using a few extreme values to make ties and edge cases common."""
    rng = random.Random(seed)
    for name in DATASETS:
        schema = pq.read_table(Path(source, f"{name}.parquet")).schema
        choices = {
            field.name: _candidate_values(
                field, field.name in NON_NULLABLE_COLUMNS[name], n_rows
            )
            for field in schema
        }
        rows = [
            {column: rng.choice(values) for column, values in choices.items()}
            for _ in range(n_rows)
        ]
        if key_columns := sorted(
            NON_NULLABLE_COLUMNS[name] - {"received_at", "load_season"}
        ):
            rows = list(
                {
                    tuple(row[column] for column in key_columns): row for row in rows
                }.values()
            )
        if name in DATASETS_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=n_rows // 5)
        pq.write_table(pa.Table.from_pylist(rows, schema), target / f"{name}.parquet")
    return str(target)


def _candidate_values(field: pa.Field, non_nullable: bool, n_rows: int) -> list:
    if field.name in ("feed_id", "row_id", "line_id"):
        return list(range(-n_rows, n_rows))
    matching = (
        values
        for (suffix, data_type), values in _VALUES_BY_NAME.items()
        if field.name.endswith(suffix) and data_type == str(field.type)
    )
    values = next(matching, [0, 1, 2, 3, 4, 7])
    return values if non_nullable else [*values, *values, None]


def _dirty_column_sql(dataset: str, column: str, data_type: str) -> str:
    expr = column
    if column in HOT_KEY_EXPRESSIONS.get(dataset, {}):
        expr = f"if(n % 3 = 0, {HOT_KEY_EXPRESSIONS[dataset][column]}, {column})"
    if column not in NON_NULLABLE_COLUMNS[dataset]:
        anomaly_clauses = {
            "DOUBLE": f"WHEN 1 THEN 'NaN'::DOUBLE WHEN 2 THEN {expr} + 0.25 WHEN 3 THEN -{expr}",
            "TIMESTAMP WITH TIME ZONE": f"WHEN 1 THEN {expr} + INTERVAL 1 MICROSECOND",
            "VARCHAR": "WHEN 1 THEN ''",
        }
        expr = f"CASE hash(n || '{column}') % 40 WHEN 0 THEN NULL {anomaly_clauses.get(data_type, '')} ELSE {expr} END"
    return f"({expr})::{data_type} AS {column}"
