-- The plays of 2025, each given the earlier seasons' win rate of teams that led, trailed or were level.
WITH decided AS (
    SELECT DISTINCT feed_id, game_id, g.season, sign(coalesce(score_differential, 0)) AS lead,
           if(posteam_id = home_team_id, home_score > away_score, away_score > home_score)::INT AS won
    FROM plays JOIN games g USING (game_id)
    WHERE home_score <> away_score
      AND coalesce(posteam_id = home_team_id, false) <> coalesce(posteam_id = away_team_id, false)
)
SELECT feed_id, game_id, won, coalesce(rate, 0.5) AS probability
FROM decided LEFT JOIN (SELECT lead, avg(won) AS rate FROM decided WHERE season < 2025 GROUP BY lead) USING (lead)
WHERE season = 2025
