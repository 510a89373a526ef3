-- The thirteen measures of every stored line, with 0 for null.
SELECT game_id, player_id, coalesce(COLUMNS('^(pass|rush|rec|total)_|^(interception|receptions|fumbles)$'), 0)
FROM stored_player_games
