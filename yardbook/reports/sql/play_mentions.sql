-- One row per play and player whom it names as passer, rusher or receiver.
SELECT feed_id, game_id, played_at,
       unnest(list_distinct([passer_player_id, rusher_player_id, receiver_player_id])) AS player_id
FROM plays
