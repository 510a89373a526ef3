-- Yards in the week of an injury report against the player's mean in weeks without one.
WITH lines AS (
    SELECT player_id, season, week,
           coalesce(pass_yards, 0)::BIGINT + coalesce(rush_yards, 0) + coalesce(rec_yards, 0) AS yards
    FROM stored_player_games JOIN games USING (game_id)
    WHERE season IS NOT NULL AND week IS NOT NULL
), cases AS (
    SELECT DISTINCT player_id, season, week, lower(trim(injury_type, ' ')) AS injury_type,
           lower(trim(status, ' ')) AS status
    FROM stored_injuries
    WHERE player_id IS NOT NULL AND season IS NOT NULL AND week IS NOT NULL
), norms AS (
    SELECT player_id, season, avg(yards) AS norm FROM lines ANTI JOIN cases USING (player_id, season, week) GROUP BY ALL
), played AS (
    SELECT player_id, season, week, avg(yards) AS yards FROM lines GROUP BY ALL
)
SELECT injury_type, status, count(*) AS n_cases, count(yards) AS n_played, avg(yards) AS mean_yards,
       avg(norm) FILTER (yards IS NOT NULL) AS norm_yards
FROM cases JOIN norms USING (player_id, season) LEFT JOIN played USING (player_id, season, week)
GROUP BY ALL
