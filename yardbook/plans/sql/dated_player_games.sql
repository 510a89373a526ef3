-- Player-game statistics with the latest date among all plays of the game.
SELECT *
FROM $player_game_stats stats
JOIN (SELECT game_id, strftime(max(game_date), '%Y%m%d')::INT AS date_key FROM plays GROUP BY game_id) dates
    USING (game_id)
