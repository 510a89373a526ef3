-- The ids of every roster entry as text.
SELECT row_id, player_id, team_id::VARCHAR AS team_id FROM rosters
