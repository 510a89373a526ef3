-- Runs of consecutive seasons with one position and team.
WITH marked AS (
    SELECT *, lag(season) OVER career IS DISTINCT FROM season::BIGINT - 1
                  OR lag(position) OVER career IS DISTINCT FROM position
                  OR lag(team_id) OVER career IS DISTINCT FROM team_id AS starts,
           lead(season) OVER career IS NULL AS is_last
    FROM $closing_roster_entries
    WINDOW career AS (PARTITION BY player_id ORDER BY season)
)
SELECT player_id, min(season) AS from_season, max(season) AS to_season, position, team_id,
       bool_or(is_last) AS is_current
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY player_id ORDER BY season) AS run FROM marked)
GROUP BY player_id, run, position, team_id
