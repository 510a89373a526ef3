-- The row counts of the four loaded tables.
SELECT 'dim_player' AS table_name, count(*) AS n_rows FROM stored_players
UNION ALL SELECT 'fact_player_game', count(*) FROM stored_player_games
UNION ALL SELECT 'fact_player_injury', count(*) FROM stored_injuries
UNION ALL SELECT 'meta_run_state', count(*) FROM stored_run_state
