-- The reports from July 2025 on about recently used players, each given the earlier rate of playing under its status.
WITH appearances AS (SELECT DISTINCT played_at, unnest(string_split(offense_players, ';')) AS player_id FROM plays),
reports AS (SELECT player_id, reported_at, min(lower(trim(status, ' '))) AS status FROM injuries GROUP BY ALL),
cases AS (
    SELECT player_id, reported_at, status, (max(played_at) > reported_at)::INT AS played,
           reported_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' AS is_past
    FROM reports JOIN appearances USING (player_id)
    WHERE epoch_us(played_at) - epoch_us(reported_at) BETWEEN -336 * 3600000000 AND 168 * 3600000000
    GROUP BY player_id, reported_at, status
    HAVING min(played_at) <= reported_at
)
SELECT player_id, reported_at, played,
       coalesce(avg(played) FILTER (is_past) OVER (PARTITION BY status), avg(played) FILTER (is_past) OVER ())
           AS probability
FROM cases
QUALIFY NOT is_past
