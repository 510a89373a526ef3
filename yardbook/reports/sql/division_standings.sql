-- Regular-season records, ranked within each division.
SELECT *, (rank() OVER (PARTITION BY season, conference, division ORDER BY win_pct DESC, point_diff DESC))::INT AS place
FROM (
    SELECT season, team_id, conference, division, count(*) FILTER (margin > 0) AS wins,
           count(*) FILTER (margin < 0) AS losses, count(*) FILTER (margin = 0) AS ties,
           (wins + ties / 2) / count(*) AS win_pct, sum(margin)::BIGINT AS point_diff
    FROM $team_sides sides LEFT JOIN teams USING (team_id)
    WHERE season IS NOT NULL AND game_type = 'REG'
    GROUP BY season, team_id, conference, division
)
