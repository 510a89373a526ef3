-- Each team's points and offense in each played game.
WITH offense AS (
    SELECT game_id, posteam_id AS team_id,
           trunc(coalesce(sum(passing_yards) FILTER (pass_attempt = 1 AND NOT isnan(passing_yards)), 0))::BIGINT
               AS passing_yards,
           trunc(coalesce(sum(rushing_yards) FILTER (rush_attempt = 1 AND NOT isnan(rushing_yards)), 0))::BIGINT
               AS rushing_yards,
           count(*) FILTER (interception = 1 OR fumble_lost = 1) AS turnovers,
           coalesce(sum(play_seconds), 0)::BIGINT AS time_of_possession_sec
    FROM plays
    GROUP BY game_id, posteam_id
)
SELECT game_id, team_id, opponent_team_id, strftime(game_date, '%Y%m%d')::INT AS date_key,
       passing_yards + rushing_yards AS total_yards, passing_yards, rushing_yards, points_scored, points_allowed,
       turnovers, time_of_possession_sec, (margin > 0)::TINYINT AS win_flag
FROM $team_sides sides LEFT JOIN offense USING (game_id, team_id)
