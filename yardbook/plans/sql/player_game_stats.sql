-- The three roles' lines side by side, with 0 for a role that the player did not have.
SELECT *, pass_tds + rush_tds + rec_tds AS total_tds
FROM (
    SELECT game_id, player_id, coalesce(COLUMNS(* EXCLUDE (game_id, player_id)), 0)
    FROM (
        SELECT * FROM $passing_stats passing
        FULL JOIN $rushing_stats rushing USING (game_id, player_id)
        FULL JOIN $receiving_stats receiving USING (game_id, player_id)
    )
)
