-- What a load of season 2025 does to each of the four stored tables.
WITH verdict AS (SELECT * FROM $season_verdicts WHERE season = 2025),
players AS (
    SELECT DISTINCT player_id FROM rosters
    WHERE season = 2025 AND player_id IS NOT NULL AND (SELECT players_fit FROM verdict)
),
lines AS (SELECT game_id, player_id FROM $write_curated WHERE (SELECT all_fit FROM verdict)),
runs AS (SELECT 'pbp_load' AS job_name FROM verdict WHERE all_fit),
affected AS (
    SELECT 'dim_player' AS table_name, (SELECT count(*) FROM stored_players) AS n_before,
           count(*) - count(s.player_id) AS n_inserted, count(s.player_id) AS n_updated
    FROM players LEFT JOIN stored_players s USING (player_id)
    UNION ALL
    SELECT 'fact_player_game', (SELECT count(*) FROM stored_player_games),
           count(*) - count(s.player_id), count(s.player_id)
    FROM lines LEFT JOIN stored_player_games s USING (game_id, player_id)
    UNION ALL
    SELECT 'fact_player_injury', count(*),
           CASE WHEN (SELECT all_fit FROM verdict) THEN (SELECT count(*) FROM $append_injuries) - count(*) ELSE 0 END, 0
    FROM stored_injuries
    UNION ALL
    SELECT 'meta_run_state', (SELECT count(*) FROM stored_run_state), count(*) - count(s.job_name), count(s.job_name)
    FROM runs LEFT JOIN stored_run_state s USING (job_name)
)
SELECT table_name, n_before + n_inserted AS n_rows, n_inserted, n_updated FROM affected
