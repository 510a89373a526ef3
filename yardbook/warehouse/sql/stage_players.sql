-- The curated players that have an id, with text defaults.
SELECT player_id, coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name,
       coalesce(full_name, '') AS full_name, coalesce(position, 'UNK') AS position, birth_date, row_id
FROM $player_dimension
WHERE player_id IS NOT NULL
