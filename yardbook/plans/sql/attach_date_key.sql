-- The date key of every player's game.
SELECT game_id, player_id, date_key FROM $dated_player_games
