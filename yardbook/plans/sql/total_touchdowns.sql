-- The touchdowns of every stored line, added up.
SELECT game_id, player_id, coalesce(pass_tds, 0)::BIGINT + coalesce(rush_tds, 0) + coalesce(rec_tds, 0) AS total_tds
FROM stored_player_games
