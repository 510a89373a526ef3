-- Each player's last roster entry of each season.
SELECT * FROM rosters
WHERE player_id IS NOT NULL AND season IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY player_id, season)
