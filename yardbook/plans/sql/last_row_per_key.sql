-- The last of the scorers' lines for each player and game.
SELECT * FROM $drop_null_keys QUALIFY line_id = max(line_id) OVER (PARTITION BY game_id, player_id)
