-- The five roster columns of the player dimension.
SELECT player_id, first_name, last_name, position, birth_date FROM rosters
