-- The scorers' lines with both ids.
SELECT * FROM stat_lines WHERE game_id IS NOT NULL AND player_id IS NOT NULL
