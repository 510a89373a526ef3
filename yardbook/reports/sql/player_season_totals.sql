-- Each player's totals per season and career.
SELECT player_id, if(grouping(season) = 1, 'career', 'season') AS level, season, count(*) AS n_games,
       sum(pass_attempts)::BIGINT AS pass_attempts, sum(completions)::BIGINT AS completions,
       sum(pass_yards)::BIGINT AS pass_yards, sum(rushing_yards)::BIGINT AS rushing_yards,
       sum(rec_yards)::BIGINT AS rec_yards, sum(total_tds)::BIGINT AS total_tds,
       sum(completions) / nullif(sum(pass_attempts), 0) AS completion_rate
FROM $player_game_stats stats
JOIN (SELECT game_id, max(season) AS season FROM plays GROUP BY game_id) seasons USING (game_id)
GROUP BY player_id, ROLLUP (season)
