-- The five report columns of every injury row.
SELECT player_id, season, week, injury_type, status FROM injuries
