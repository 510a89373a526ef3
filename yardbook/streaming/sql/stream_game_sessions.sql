-- Each game's rows, cut wherever more than ten minutes pass.
WITH gaps AS (
    SELECT game_id, played_at,
           epoch_us(played_at) - epoch_us(lag(played_at) OVER (PARTITION BY game_id ORDER BY played_at)) AS gap
    FROM plays
    WHERE game_id IS NOT NULL AND played_at IS NOT NULL
)
SELECT game_id, min(played_at) AS first_at, max(played_at) AS last_at, count(*) AS n_rows
FROM (SELECT *, count(*) FILTER (gap > 600000000) OVER (PARTITION BY game_id ORDER BY played_at) AS breaks FROM gaps)
GROUP BY game_id, breaks
