-- Each played game from the side of each of its teams.
WITH played AS (
    SELECT * FROM games WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_team_id <> away_team_id
)
SELECT *, points_scored::BIGINT - points_allowed AS margin
FROM (
    SELECT *, home_team_id AS team_id, away_team_id AS opponent_team_id, true AS is_home,
           home_score AS points_scored, away_score AS points_allowed
    FROM played
    UNION ALL
    SELECT *, away_team_id, home_team_id, false, away_score, home_score FROM played
)
