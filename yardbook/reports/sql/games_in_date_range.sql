-- The stored lines between two date keys.
SELECT * FROM stored_player_games WHERE date_key BETWEEN 20221106 AND 20231126
