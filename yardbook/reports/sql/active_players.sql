-- The exact number of different players in the lineups per week, per season and overall.
SELECT ['week', 'season', NULL, 'all'][grouping(season, week) + 1] AS level, season, week,
       count(DISTINCT player_id) AS n_players
FROM (SELECT season, week, unnest(string_split(offense_players, ';')) AS player_id FROM plays)
WHERE season IS NOT NULL AND week IS NOT NULL AND player_id <> ''
GROUP BY ROLLUP (season, week)
