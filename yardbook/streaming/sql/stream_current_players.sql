-- Each player's variant that first appeared last in their latest season.
SELECT player_id, coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name,
       coalesce(v.first_name || ' ' || v.last_name, '') AS full_name, coalesce(position, 'UNK') AS position,
       birth_date, season, row_id
FROM (
    SELECT player_id, first_name, last_name, position, birth_date, season, min(row_id) AS row_id
    FROM rosters
    WHERE player_id IS NOT NULL
    GROUP BY ALL
) v
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY season DESC NULLS LAST, row_id DESC) = 1
