-- The receiving line of every player with a catch in every game.
SELECT game_id, receiver_player_id AS player_id, count(*) AS receptions,
       trunc(coalesce(sum(receiving_yards) FILTER (NOT isnan(receiving_yards)), 0))::BIGINT AS rec_yards,
       trunc(coalesce(sum(pass_touchdown) FILTER (NOT isnan(pass_touchdown)), 0))::BIGINT AS rec_tds
FROM plays
WHERE complete_pass = 1 AND game_id IS NOT NULL AND receiver_player_id IS NOT NULL
GROUP BY game_id, receiver_player_id
