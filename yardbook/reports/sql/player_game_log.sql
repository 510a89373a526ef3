-- Each player's games in date order.
SELECT player_id, game_id, (row_number() OVER career)::INT AS game_no, s.date_key, game_date,
       (game_date - lag(game_date) OVER career)::INT AS days_since_previous,
       pass_yards, rush_yards, rec_yards, total_tds
FROM stored_player_games s JOIN $date_key_to_date dates USING (game_id, player_id)
WINDOW career AS (PARTITION BY player_id ORDER BY s.date_key NULLS LAST, game_id)
