-- The games from July 2024 on, each given the player's mean yards on earlier dates.
SELECT game_id, player_id, count(*) OVER history AS n_history, yards, avg(yards) OVER history AS forecast
FROM (SELECT *, coalesce(rush_yards, 0)::BIGINT + coalesce(rec_yards, 0) AS yards FROM stored_player_games)
WHERE date_key IS NOT NULL
WINDOW history AS (PARTITION BY player_id ORDER BY date_key RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY date_key >= 20240701 AND n_history > 0
