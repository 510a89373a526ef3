-- The rosters as they are.
SELECT * FROM rosters
