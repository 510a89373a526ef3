-- Control totals after season 2025 is loaded twice into an empty warehouse, in each mode.
WITH modes(mode, false_id) AS (VALUES ('default', NULL), ('legacy', 'None')),
lines AS (SELECT * FROM $season_player_games WHERE season = 2025),
loads AS (
    SELECT mode,
           NOT EXISTS (
               FROM rosters
               WHERE season = 2025 AND coalesce(player_id, false_id) IS NOT NULL
                 AND (length(player_id) > 20 OR length(first_name) > 100 OR length(last_name) > 100
                      OR length(first_name || ' ' || last_name) > 200 OR length(position) > 10)
           ) AS players_fit,
           NOT EXISTS (FROM lines WHERE oversized) AS games_fit,
           (SELECT count(DISTINCT coalesce(player_id, false_id)) FROM rosters WHERE season = 2025) AS players,
           (SELECT count(coalesce(player_id, false_id)) FROM injuries WHERE load_season = 2025) AS reports
    FROM modes
)
SELECT mode,
       if(players_fit, players, 0) AS n_players,
       count(game_id) AS n_player_games,
       if(players_fit AND games_fit, reports * if(mode = 'legacy', 2, 1), 0) AS n_injuries,
       coalesce(sum(pass_yards), 0)::BIGINT AS pass_yards,
       coalesce(sum(rushing_yards) FILTER (mode = 'default'), 0)::BIGINT AS rush_yards,
       strptime((max(date_key) FILTER (mode = 'default'))::VARCHAR, '%Y%m%d')::DATE AS last_game_date
FROM loads LEFT JOIN lines ON players_fit AND games_fit
GROUP BY mode, players_fit, games_fit, players, reports
