-- The scheduled games and those known only from their plays.
SELECT game_id, TRY_CAST(season AS SMALLINT) AS season, TRY_CAST(week AS TINYINT) AS week, game_date,
       home_team_id, away_team_id, home_score, away_score, left(status, 50) AS status, left(venue, 128) AS venue,
       TIMESTAMPTZ '2026-01-15 00:00:00+00' AS created_at
FROM (
    SELECT * FROM games
    UNION ALL BY NAME
    SELECT game_id, max(season) AS season, max(week) AS week, max(game_date) AS game_date
    FROM plays ANTI JOIN games USING (game_id)
    GROUP BY game_id
)
WHERE length(game_id) <= 20
