-- Each team's games of a season in order, with its running record.
SELECT team_id, game_id, season, (row_number() OVER schedule)::INT AS game_no, game_date, opponent_team_id, is_home,
       points_scored, points_allowed, count(*) FILTER (margin > 0) OVER schedule AS wins,
       count(*) FILTER (margin < 0) OVER schedule AS losses, count(*) FILTER (margin = 0) OVER schedule AS ties
FROM $team_sides
WINDOW schedule AS (PARTITION BY team_id, season ORDER BY game_date NULLS LAST, game_id)
