-- The rows and players of the three curated datasets of season 2025.
SELECT 'players' AS dataset, 'written' AS status, count(*) AS n_rows, count(DISTINCT player_id) AS n_players
FROM (SELECT DISTINCT player_id, first_name, last_name, position, birth_date FROM rosters WHERE season = 2025)
UNION ALL
SELECT 'player_game', 'written', count(*), count(DISTINCT player_id) FROM $write_curated
UNION ALL
SELECT 'injuries', 'written', count(*), count(DISTINCT player_id) FROM injuries WHERE load_season = 2025
