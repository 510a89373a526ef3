-- The players found by the three example searches.
SELECT search_no, player_id, first_name, last_name, position, active
FROM (VALUES (1, 'morvanek', NULL, NULL), (2, NULL, 'qb', 1), (3, 'morvanek', 'wr', 1))
    searches(search_no, wanted_name, wanted_position, wanted_active)
JOIN stored_players
    ON (wanted_name IS NULL OR lower(strip_accents(last_name)) = wanted_name)
   AND (wanted_position IS NULL OR lower(strip_accents(position)) = wanted_position)
   AND (wanted_active IS NULL OR active = wanted_active)
