-- The passing line of every passer in every game.
SELECT game_id, passer_player_id AS player_id, count(*) AS pass_attempts,
       trunc(coalesce(sum(complete_pass) FILTER (NOT isnan(complete_pass)), 0))::BIGINT AS completions,
       trunc(coalesce(sum(passing_yards) FILTER (NOT isnan(passing_yards)), 0))::BIGINT AS pass_yards,
       trunc(coalesce(sum(pass_touchdown) FILTER (NOT isnan(pass_touchdown)), 0))::BIGINT AS pass_tds,
       trunc(coalesce(sum(interception) FILTER (NOT isnan(interception)), 0))::BIGINT AS interception
FROM plays
WHERE pass_attempt = 1 AND game_id IS NOT NULL AND passer_player_id IS NOT NULL
GROUP BY game_id, passer_player_id
