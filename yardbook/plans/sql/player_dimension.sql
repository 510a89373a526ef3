-- The distinct descriptions of players, each at its first position in the rosters.
SELECT player_id, first_name, last_name, position, birth_date,
       first_name || ' ' || last_name AS full_name, min(row_id) AS row_id
FROM rosters
GROUP BY player_id, first_name, last_name, position, birth_date
