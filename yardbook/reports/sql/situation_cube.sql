-- Passes and runs by every subset of season, team and down.
SELECT grouping(season, posteam_id, down)::INT AS rolled_up, season, posteam_id, down, count(*) AS n_plays,
       count(DISTINCT game_id) AS n_games, avg((play_type = 'pass')::INT) AS pass_rate,
       avg(if(isfinite(passing_yards), passing_yards, 0) + if(isfinite(rushing_yards), rushing_yards, 0))
           AS yards_per_play
FROM plays
WHERE play_type IN ('pass', 'run')
GROUP BY CUBE (season, posteam_id, down)
HAVING count(*) > 0
