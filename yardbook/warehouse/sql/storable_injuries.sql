-- The injury reports that have an id, cut, rounded and clamped to fit their table.
SELECT left(player_id, 20) AS player_id,
       CASE WHEN season_number IS NOT NULL THEN least(greatest(round(season_number), -32768), 32767)::SMALLINT END
           AS season,
       CASE WHEN week_number IS NOT NULL THEN least(greatest(round(week_number), -128), 127)::TINYINT END AS week,
       left(injury_type, 100) AS injury_type, left(status, 50) AS status, load_season
FROM $numbered_injuries
WHERE player_id IS NOT NULL
