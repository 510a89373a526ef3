-- The players whom the rosters of 2025 add or alter.
SELECT player_id, if(s.player_id IS NULL, 'added', 'altered') AS kind,
       CASE WHEN kind = 'altered' THEN concat_ws(',',
           CASE WHEN s.first_name IS DISTINCT FROM m.first_name THEN 'first_name' END,
           CASE WHEN s.last_name IS DISTINCT FROM m.last_name THEN 'last_name' END,
           CASE WHEN s.full_name IS DISTINCT FROM m.full_name THEN 'full_name' END,
           CASE WHEN s.position IS DISTINCT FROM m.position THEN 'position' END,
           CASE WHEN s.birth_date IS DISTINCT FROM m.birth_date THEN 'birth_date' END,
           CASE WHEN s.active IS DISTINCT FROM m.active THEN 'active' END
       ) END AS changed
FROM $upsert_players m LEFT JOIN stored_players s USING (player_id)
WHERE changed IS DISTINCT FROM ''
