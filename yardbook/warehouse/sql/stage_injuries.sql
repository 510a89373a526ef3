-- The injury reports that have an id, with season and week as numbers.
SELECT player_id, season_number AS season, week_number AS week, injury_type, status
FROM $numbered_injuries
WHERE player_id IS NOT NULL
