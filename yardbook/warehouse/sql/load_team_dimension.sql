-- The teams, cut to fit their dimension.
SELECT team_id, left(team_name, 100) AS team_name, left(city, 100) AS city, left(abbreviation, 10) AS abbreviation,
       left(conference, 10) AS conference, left(division, 50) AS division, coalesce(active, 1)::TINYINT AS active
FROM teams
