-- The run state after three jobs have recorded a run.
WITH runs AS (
    SELECT job_name, strptime(max(date_key)::VARCHAR, '%Y%m%d')::DATE AS last_game_date
    FROM (VALUES ('pbp_load', 2025), ('pbp_backfill', 2023), ('archive_import', 2022)) jobs(job_name, season)
    LEFT JOIN $season_player_games lines USING (season)
    GROUP BY job_name
)
SELECT * FROM stored_run_state ANTI JOIN runs USING (job_name)
UNION ALL
SELECT r.job_name, TIMESTAMP '2026-01-15 00:00:00', r.last_game_date, s.notes,
       if(s.job_name IS NULL, TIMESTAMPTZ '2026-01-15 00:00:00+00', s.created_at), TIMESTAMPTZ '2026-01-15 00:00:00+00'
FROM runs r LEFT JOIN stored_run_state s USING (job_name)
