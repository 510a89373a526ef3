-- The rushing line of every ball carrier in every game.
SELECT game_id, rusher_player_id AS player_id, count(*) AS rush_attempts,
       trunc(coalesce(sum(rushing_yards) FILTER (NOT isnan(rushing_yards)), 0))::BIGINT AS rushing_yards,
       trunc(coalesce(sum(rush_touchdown) FILTER (NOT isnan(rush_touchdown)), 0))::BIGINT AS rush_tds
FROM plays
WHERE rush_attempt = 1 AND game_id IS NOT NULL AND rusher_player_id IS NOT NULL
GROUP BY game_id, rusher_player_id
