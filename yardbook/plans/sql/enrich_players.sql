-- The player dimension with height, weight and team from the rosters, wherever those give one.
SELECT s.* REPLACE (
    coalesce(p.height_cm, s.height_cm) AS height_cm,
    coalesce(p.weight_kg, s.weight_kg) AS weight_kg,
    coalesce(p.current_team_id, s.current_team_id) AS current_team_id,
    if(p.player_id IS NULL, s.updated_at, TIMESTAMPTZ '2026-01-15 00:00:00+00') AS updated_at
)
FROM stored_players s LEFT JOIN $fill_player_profiles p ON p.player_id = s.player_id
