-- The stored players' text with defaults for null.
SELECT player_id, coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name,
       coalesce(full_name, '') AS full_name, coalesce(position, 'UNK') AS position
FROM stored_players
