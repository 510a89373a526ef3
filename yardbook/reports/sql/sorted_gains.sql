-- All yards of runs and of catches per season and down, in ascending order.
SELECT season, down, kind, list(yards ORDER BY yards) AS gains
FROM (
    SELECT season, down, 'rush' AS kind, rushing_yards AS yards FROM plays WHERE rush_attempt = 1
    UNION ALL SELECT season, down, 'pass', passing_yards FROM plays WHERE complete_pass = 1
)
WHERE isfinite(yards)
GROUP BY season, down, kind
