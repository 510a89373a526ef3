-- The player-game facts after the relation `batch`, which has one row per key, is merged into them.
SELECT * FROM stored_player_games ANTI JOIN batch USING (game_id, player_id)
UNION ALL
SELECT b.game_id, b.player_id, s.team_id, s.opponent_team_id, coalesce(b.date_key, s.date_key),
       if(s.game_id IS NULL, 0, s.snaps),
       b.pass_attempts::INT, b.completions::INT, b.pass_yards::INT, b.pass_tds::INT, b.interception::INT,
       b.rush_attempts::INT, b.rush_yards::INT, b.rush_tds::INT, b.receptions::INT, b.rec_yards::INT,
       b.rec_tds::INT, b.total_tds::INT, 0,
       if(s.game_id IS NULL, 0::DECIMAL(6, 2), s.fantasy_points),
       if(s.game_id IS NULL, TIMESTAMPTZ '2026-01-15 00:00:00+00', s.created_at), TIMESTAMPTZ '2026-01-15 00:00:00+00'
FROM batch b LEFT JOIN stored_player_games s USING (game_id, player_id)
