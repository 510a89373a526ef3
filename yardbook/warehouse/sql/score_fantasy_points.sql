-- The standard fantasy points of every stored line.
SELECT game_id, player_id,
       TRY_CAST(0.04 * pass_yards + 4 * pass_tds - 2 * interception + 0.1 * (rush_yards + rec_yards)
                + 6 * (rush_tds + rec_tds) + receptions - 2 * fumbles AS DECIMAL(6, 2)) AS fantasy_points
FROM (SELECT game_id, player_id, COLUMNS(* EXCLUDE (game_id, player_id))::BIGINT FROM $coalesce_measures)
