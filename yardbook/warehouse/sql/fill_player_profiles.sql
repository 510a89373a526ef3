-- Each player's latest usable height, weight and team.
SELECT player_id,
       round(2.54 * last(height_in ORDER BY season NULLS FIRST, row_id)
           FILTER (isfinite(height_in) AND height_in > 0 AND height_in < 1000))::INT AS height_cm,
       round(0.45359237 * last(weight_lb ORDER BY season NULLS FIRST, row_id)
           FILTER (isfinite(weight_lb) AND weight_lb > 0 AND weight_lb < 1000))::INT AS weight_kg,
       last(team_id ORDER BY season NULLS FIRST, row_id) FILTER (team_id IS NOT NULL) AS current_team_id,
       max(season) AS last_season
FROM rosters
WHERE player_id IS NOT NULL
GROUP BY player_id
