-- Opponent-adjusted margins after twenty iterations.
WITH RECURSIVE sides AS MATERIALIZED (SELECT * FROM $team_sides WHERE season IS NOT NULL),
ratings(iteration, season, team_id, rating) AS (
    SELECT DISTINCT 0, season, team_id, 0::DOUBLE FROM sides
    UNION ALL
    SELECT iteration + 1, s.season, s.team_id, sum(margin + rating) / (count(*) + 1)
    FROM sides s JOIN ratings r ON r.season = s.season AND r.team_id = s.opponent_team_id
    WHERE iteration < 20
    GROUP BY iteration, s.season, s.team_id
)
SELECT season, team_id, count(*) AS n_games, avg(margin) AS mean_margin, rating
FROM sides JOIN ratings USING (season, team_id)
WHERE iteration = 20
GROUP BY season, team_id, rating
