-- The player-game facts with team, opponent, snaps and fumbles from the plays, wherever those give one.
SELECT s.* REPLACE (
    coalesce(t.team_id, s.team_id) AS team_id,
    coalesce(t.opponent_team_id, s.opponent_team_id) AS opponent_team_id,
    coalesce(n.snaps, s.snaps)::INT AS snaps,
    coalesce(t.fumbles, s.fumbles)::INT AS fumbles,
    if(t.game_id IS NULL AND n.game_id IS NULL, s.updated_at, TIMESTAMPTZ '2026-01-15 00:00:00+00') AS updated_at
)
FROM stored_player_games s
LEFT JOIN $player_game_teams_and_fumbles t ON t.game_id = s.game_id AND t.player_id = s.player_id
LEFT JOIN (SELECT game_id, player_id, sum(snaps) AS snaps FROM $player_snap_counts GROUP BY game_id, player_id) n
    ON n.game_id = s.game_id AND n.player_id = s.player_id
