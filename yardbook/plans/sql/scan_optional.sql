-- The row count of each input.
SELECT 'plays' AS dataset, count(*) AS n_rows FROM plays
UNION ALL SELECT 'rosters', count(*) FROM rosters
UNION ALL SELECT 'injuries', count(*) FROM injuries
UNION ALL SELECT 'stat_lines', count(*) FROM stat_lines
