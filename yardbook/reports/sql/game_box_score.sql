-- Every stored line with its player's name.
SELECT game_id, player_id, full_name, position, team_id, pass_attempts, pass_completions, pass_yards, pass_tds,
       interception, rush_attempts, rush_yards, rush_tds, receptions, rec_yards, rec_tds, total_tds, fumbles
FROM stored_player_games LEFT JOIN stored_players USING (player_id)
