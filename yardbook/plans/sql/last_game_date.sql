-- The latest date of any player's game.
SELECT 'pbp_load' AS job_name, strptime(max(date_key)::VARCHAR, '%Y%m%d')::DATE AS last_game_date
FROM $dated_player_games
