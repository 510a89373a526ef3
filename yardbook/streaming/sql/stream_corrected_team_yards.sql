-- Each team's yards per game over the current plays.
SELECT game_id, posteam_id, count(*) AS n_plays,
       coalesce(sum(passing_yards) FILTER (NOT isnan(passing_yards)), 0) AS passing_yards,
       coalesce(sum(rushing_yards) FILTER (NOT isnan(rushing_yards)), 0) AS rushing_yards
FROM $latest_play_versions
WHERE posteam_id IS NOT NULL
GROUP BY game_id, posteam_id
