-- Each pair's production per season.
SELECT season, passer_player_id, receiver_player_id, count(*) AS targets,
       count(*) FILTER (complete_pass = 1) AS receptions,
       coalesce(sum(receiving_yards) FILTER (complete_pass = 1 AND NOT isnan(receiving_yards)), 0) AS rec_yards,
       count(*) / sum(count(*)) OVER (PARTITION BY season, passer_player_id) AS target_share
FROM plays
WHERE pass_attempt = 1 AND season IS NOT NULL AND passer_player_id IS NOT NULL AND receiver_player_id IS NOT NULL
GROUP BY season, passer_player_id, receiver_player_id
