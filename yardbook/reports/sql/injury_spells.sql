-- Runs of consecutive weeks with reports of one injury.
WITH reports AS (
    SELECT player_id, season::INT AS season, lower(trim(injury_type, ' ')) AS injury_type, week::INT AS week,
           lower(trim(status, ' ')) AS status
    FROM stored_injuries
    WHERE player_id IS NOT NULL AND season IS NOT NULL AND week IS NOT NULL AND injury_type IS NOT NULL
)
SELECT player_id, season, injury_type, min(week) AS first_week, max(week) AS last_week,
       count(DISTINCT week) AS n_weeks, count(DISTINCT week) FILTER (status = 'out') AS weeks_out
FROM (
    SELECT *, week - dense_rank() OVER (PARTITION BY player_id, season, injury_type ORDER BY week) AS run FROM reports
)
GROUP BY player_id, season, injury_type, run
