-- Each player's latest report.
SELECT player_id, reported_at, status, injury_type, count(*) OVER (PARTITION BY player_id) AS n_reports
FROM injuries
WHERE player_id IS NOT NULL AND reported_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY player_id ORDER BY reported_at DESC, status NULLS LAST, injury_type NULLS LAST
) = 1
