-- The player-game facts after the last storable line of each player and game is merged into them.
WITH batch AS (
    SELECT *, NULL::INT AS date_key
    FROM $stage_player_games
    WHERE length(game_id) <= 20 AND length(player_id) <= 20
      AND COLUMNS(* EXCLUDE (line_id, game_id, player_id)) BETWEEN -2147483648 AND 2147483647
    QUALIFY line_id = max(line_id) OVER (PARTITION BY game_id, player_id)
)
SELECT * FROM $merged_player_games
