-- One row per roster or scorer's value that a load would drop, zero or refuse.
WITH texts(source, source_id, column_name, value, longest, is_key) AS (
    SELECT 'rosters', row_id, 'player_id', player_id, 20, true FROM rosters
    UNION ALL SELECT 'rosters', row_id, 'first_name', first_name, 100, false FROM rosters
    UNION ALL SELECT 'rosters', row_id, 'last_name', last_name, 100, false FROM rosters
    UNION ALL SELECT 'rosters', row_id, 'full_name', first_name || ' ' || last_name, 200, false FROM rosters
    UNION ALL SELECT 'rosters', row_id, 'position', position, 10, false FROM rosters
    UNION ALL SELECT 'stat_lines', line_id, 'game_id', game_id, 20, true FROM stat_lines
    UNION ALL SELECT 'stat_lines', line_id, 'player_id', player_id, 20, true FROM stat_lines
)
SELECT source, source_id, column_name, if(value IS NULL, 'null_key', 'too_long') AS problem
FROM texts
WHERE value IS NULL AND is_key OR length(value) > longest
UNION ALL
SELECT 'stat_lines', line_id, figure, if(number IS NULL, 'not_a_number', 'out_of_range')
FROM $typed_figures
WHERE text IS NOT NULL AND (number IS NULL OR trunc(number) NOT BETWEEN -2147483648 AND 2147483647)
