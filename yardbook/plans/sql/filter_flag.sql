-- The completed passes.
SELECT feed_id, game_id, play_no FROM plays WHERE complete_pass = 1
