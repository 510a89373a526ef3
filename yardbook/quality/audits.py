"""Pre-load and post-load audits for constraints that the warehouse does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    struct,
    when,
)

from yardbook.functions.numbers import add_counts, fits_integer_type, parse_number
from yardbook.functions.text import differing_fields, full_name
from yardbook.operators.columns import drop_null_keys
from yardbook.operators.games import filter_played_games
from yardbook.operators.player_stats import PLAYER_GAME_KEY, player_game_stats
from yardbook.operators.skew import lookup_join
from yardbook.scratch import materialize
from yardbook.warehouse.spec import UPDATED_AT
from yardbook.warehouse.staging import MEASURE_ALIASES
from yardbook.warehouse.tables import (
    DIM_PLAYER,
    MEASURES,
    STAGED_MEASURES,
    STG_PLAYER_GAME,
    STG_PLAYERS,
    STAGING_TO_FACT_COLUMNS,
)


def roster_violations(rosters: DataFrame) -> DataFrame:
    """Return `source_id`, `column_name` and `problem` for each roster value that would be dropped or rejected."""
    length_checks = DIM_PLAYER.violations(STG_PLAYERS.columns)
    return _unpivot_violations(
        rosters.withColumn("full_name", full_name()),
        "row_id",
        _build_text_checks(length_checks, DIM_PLAYER.key),
    )


def stat_line_violations(lines: DataFrame) -> DataFrame:
    """Return `source_id`, `column_name` and `problem` for each raw value that would be dropped, zeroed or rejected."""
    checks = _build_text_checks(
        STG_PLAYER_GAME.violations(PLAYER_GAME_KEY), PLAYER_GAME_KEY
    )
    measures = [
        name
        for name in lines.columns
        if MEASURE_ALIASES.get(name, name) in STAGED_MEASURES
    ]
    for name in measures:
        parsed = col(f"{name}_number")
        is_unparseable = col(name).isNotNull() & parsed.isNull()
        checks[name] = when(is_unparseable, "not_a_number").when(
            ~fits_integer_type(parsed, "int"), "out_of_range"
        )
    return _unpivot_violations(
        lines.withColumns({f"{name}_number": parse_number(name) for name in measures}),
        "line_id",
        checks,
    )


def _build_text_checks(
    length_checks: Mapping[str, Column], key: Sequence[str]
) -> dict[str, Column]:
    checks = {
        name: when(is_too_long, "too_long")
        for name, is_too_long in length_checks.items()
    }
    return checks | {
        name: checks[name].when(col(name).isNull(), "null_key") for name in key
    }


def _unpivot_violations(
    rows: DataFrame, row_id: str, checks: Mapping[str, Column]
) -> DataFrame:
    results_by_column = map_from_arrays(lit(list(checks)), array(*checks.values()))
    unpivoted = rows.select(
        col(row_id).alias("source_id"),
        explode(results_by_column).alias("column_name", "problem"),
    )
    return drop_null_keys(unpivoted, ["problem"])


def find_orphan_keys(
    rows: DataFrame, columns: Sequence[str], known: DataFrame, referenced_key: str
) -> DataFrame:
    """Return foreign key values in `columns` with no matching `referenced_key` in `known`, with their row counts.

    Values are aggregated before the join, so a hot key contributes only one row per column.
    """
    key_counts = (
        drop_null_keys(
            rows.unpivot([], list(columns), "column_name", "missing_id"), ["missing_id"]
        )
        .groupBy("column_name", "missing_id")
        .agg(count("*").alias("n_rows"))
    )
    unmatched = key_counts.join(
        known.select(col(referenced_key).alias("missing_id")).distinct(),
        "missing_id",
        "left_anti",
    )
    return unmatched.select("column_name", col("missing_id").cast("string"), "n_rows")


def reconcile(stored_stats: DataFrame, plays: DataFrame) -> DataFrame:
    """Return player-games where the stored facts differ from the plays, for games present in both.

    Plays are aggregated once, and both sides are filtered to the shared games before the full outer join.
    """
    measures = [name for name in MEASURES if name != "fumbles"]

    def filter_shared_games(rows: DataFrame, other: DataFrame) -> DataFrame:
        return lookup_join(
            rows, other.select("game_id").distinct(), ["game_id"], "left_semi"
        )

    def nest_measures(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*PLAYER_GAME_KEY, struct(*measures).alias(name))

    def sum_yards(name: str) -> Column:
        return add_counts(
            f"{name}.pass_yards", f"{name}.rush_yards", f"{name}.rec_yards"
        )

    aggregated = player_game_stats(plays).withColumnsRenamed(
        {**STAGING_TO_FACT_COLUMNS, "rushing_yards": "rush_yards"}
    )
    computed_stats = materialize(filter_shared_games(aggregated, stored_stats))
    joined = nest_measures(
        filter_shared_games(stored_stats, computed_stats), "stored"
    ).join(nest_measures(computed_stats, "plays"), list(PLAYER_GAME_KEY), "full")
    mismatch_type = when(col("plays").isNull(), "only_stored").when(
        col("stored").isNull(), "only_plays"
    )
    changed_columns = differing_fields("stored", "plays", measures)
    return joined.select(
        *PLAYER_GAME_KEY,
        mismatch_type.otherwise("differs").alias("kind"),
        when(mismatch_type.isNull(), changed_columns).alias("changed"),
        (sum_yards("plays") - sum_yards("stored")).alias("yards_gap"),
    ).filter(~col("changed").eqNullSafe(""))


def schedule_coverage(
    games: DataFrame, plays: DataFrame, stored_stats: DataFrame
) -> DataFrame:
    """Count played games per season and week, broken down by load status.

    A game with plays but no stored statistics is awaiting load; one with neither must be requested from the provider.
    """
    schedule = filter_played_games(games)
    for flag, df in (("has_plays", plays), ("is_stored", stored_stats)):
        flagged_games = df.select("game_id").distinct().withColumn(flag, lit(True))
        schedule = schedule.join(flagged_games, "game_id", "left").fillna({flag: False})
    has_plays = col("has_plays")
    is_stored = col("is_stored")
    return schedule.groupBy("season", "week").agg(
        count("*").alias("n_played"),
        count_if(is_stored).alias("n_stored"),
        count_if(has_plays & ~is_stored).alias("n_awaiting_load"),
        count_if(~has_plays & ~is_stored).alias("n_undelivered"),
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows 'added', 'removed' or 'altered' between two snapshots, listing differing columns in `changed`.

    `updated_at` is excluded from the comparison because a load sets it on every matched row.
    """
    compare_columns = [name for name in after.columns if name not in (*key, UPDATED_AT)]
    old, new = (
        df.select(*key, struct(*compare_columns).alias(name))
        for name, df in (("old", before), ("new", after))
    )
    change_type = when(col("old").isNull(), "added").when(
        col("new").isNull(), "removed"
    )
    changed_columns = when(
        change_type.isNull(), differing_fields("old", "new", compare_columns)
    )
    return (
        old.join(new, list(key), "full")
        .select(
            *key,
            change_type.otherwise("altered").alias("kind"),
            changed_columns.alias("changed"),
        )
        .filter(~col("changed").eqNullSafe(""))
    )
