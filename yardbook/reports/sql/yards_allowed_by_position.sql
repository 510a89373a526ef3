-- Each defence's yards allowed by role and position.
WITH gains AS (
    SELECT season, defteam_id, 'pass' AS role, passer_player_id AS player_id, passing_yards AS yards
    FROM plays WHERE pass_attempt = 1
    UNION ALL SELECT season, defteam_id, 'rush', rusher_player_id, rushing_yards FROM plays WHERE rush_attempt = 1
    UNION ALL SELECT season, defteam_id, 'catch', receiver_player_id, receiving_yards FROM plays WHERE complete_pass = 1
)
SELECT season, defteam_id, role, coalesce(position, 'UNK') AS position, count(*) AS n_plays,
       coalesce(sum(yards) FILTER (NOT isnan(yards)), 0) AS yards
FROM gains LEFT JOIN $closing_roster_entries entries USING (season, player_id)
WHERE season IS NOT NULL AND defteam_id IS NOT NULL
GROUP BY ALL
