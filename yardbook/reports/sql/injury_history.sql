-- Each player's stored reports, numbered.
SELECT player_id,
       (row_number() OVER (
           PARTITION BY player_id
           ORDER BY season NULLS LAST, week NULLS LAST, created_at NULLS LAST, injury_type NULLS LAST, status NULLS LAST
       ))::INT AS report_no,
       season, week, injury_type, status, created_at
FROM stored_injuries
WHERE player_id IS NOT NULL
