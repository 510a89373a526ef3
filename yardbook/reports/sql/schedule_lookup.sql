-- The games of a season, of a season's turn of the year, and of a date range.
WITH named AS (SELECT * FROM $load_team_dimension),
searched AS (SELECT unnest([1, 2, 3]) AS search_no, * FROM $load_game_dimension)
SELECT search_no, game_id, season, week, game_date, home_team_id, home.team_name AS home_team_name,
       away_team_id, away.team_name AS away_team_name, home_score, away_score, status, venue
FROM searched
LEFT JOIN named home ON home.team_id = home_team_id
LEFT JOIN named away ON away.team_id = away_team_id
WHERE CASE search_no
    WHEN 1 THEN season = 2025
    WHEN 2 THEN season = 2024 AND game_date BETWEEN '2024-12-22' AND '2025-01-05'
    ELSE game_date BETWEEN '2023-01-01' AND '2023-11-05'
END
