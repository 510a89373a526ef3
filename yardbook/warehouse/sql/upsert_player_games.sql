-- The player-game facts after the statistics of all plays are merged into them.
WITH lines AS (SELECT * RENAME (rushing_yards AS rush_yards) FROM $dated_player_games),
batch AS (
    SELECT * FROM lines
    WHERE NOT EXISTS (
        FROM lines
        WHERE length(game_id) > 20 OR length(player_id) > 20
           OR greatest(*COLUMNS(* EXCLUDE (game_id, player_id, date_key))) > 2147483647
           OR least(*COLUMNS(* EXCLUDE (game_id, player_id, date_key))) < -2147483648
    )
)
SELECT * FROM $merged_player_games
