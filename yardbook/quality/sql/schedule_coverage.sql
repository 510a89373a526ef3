-- The played games of each week, by whether the warehouse has them, only the feed, or neither.
SELECT season, week, count(*) AS n_played, count(*) FILTER (is_stored) AS n_stored,
       count(*) FILTER (has_plays AND NOT is_stored) AS n_awaiting_load,
       count(*) FILTER (NOT has_plays AND NOT is_stored) AS n_undelivered
FROM (
    SELECT season, week, EXISTS (FROM plays p WHERE p.game_id = g.game_id) AS has_plays,
           EXISTS (FROM stored_player_games s WHERE s.game_id = g.game_id) AS is_stored
    FROM $team_sides g
    WHERE is_home
)
GROUP BY season, week
