-- The five report columns of the stored injuries.
SELECT player_id, season, week, injury_type, status FROM stored_injuries
