-- Nulls, NaNs, distinct values and range of the roll-up's play columns per season.
SELECT season, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null, 0::BIGINT AS n_nan,
       count(DISTINCT value) AS n_distinct, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value
FROM plays
UNPIVOT INCLUDE NULLS (value FOR column_name IN (game_id, passer_player_id, rusher_player_id, receiver_player_id))
GROUP BY season, column_name
UNION ALL
SELECT season, column_name, count(*), count(*) - count(value), count(*) FILTER (isnan(value)),
       count(DISTINCT value) FILTER (NOT isnan(value)),
       min(value) FILTER (NOT isnan(value)), max(value) FILTER (NOT isnan(value))
FROM plays
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    pass_attempt, complete_pass, rush_attempt, pass_touchdown, rush_touchdown, interception,
    passing_yards, rushing_yards, receiving_yards
))
GROUP BY season, column_name
