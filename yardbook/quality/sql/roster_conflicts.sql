-- The players with several variants in a season.
SELECT season, player_id, count(*) AS n_entries, count(DISTINCT stands_at) AS n_variants,
       max(stands_at) AS winning_row_id, arg_max(stands_at, row_id) = max(stands_at) AS last_entry_wins
FROM (
    SELECT *,
           min(row_id) OVER (PARTITION BY season, player_id, first_name, last_name, position, birth_date) AS stands_at
    FROM rosters
    WHERE season IS NOT NULL AND player_id IS NOT NULL
)
GROUP BY season, player_id
HAVING n_variants > 1
