-- For each season, whether it has the required feeds and how far a load of it gets.
WITH seasons AS (SELECT season FROM rosters UNION SELECT season FROM plays),
checked AS (
    SELECT season,
           EXISTS (FROM rosters r WHERE r.season = s.season)
               AND EXISTS (FROM plays p WHERE p.season = s.season) AS complete,
           NOT EXISTS (
               FROM rosters r
               WHERE r.season = s.season AND player_id IS NOT NULL
                 AND (length(player_id) > 20 OR length(first_name) > 100 OR length(last_name) > 100
                      OR length(first_name || ' ' || last_name) > 200 OR length(position) > 10)
           ) AS players_fit,
           season NOT IN (SELECT season FROM $season_player_games WHERE oversized) AS games_fit
    FROM (FROM seasons UNION SELECT 2025) s
    WHERE season IS NOT NULL
)
SELECT season, complete, players_fit, players_fit AND games_fit AS all_fit FROM checked
