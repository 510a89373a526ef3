-- The ids that point at no player, game or team.
WITH used(source, column_name, target, missing_id) AS (
    SELECT 'plays', 'passer_player_id', 'player', passer_player_id FROM plays
    UNION ALL SELECT 'plays', 'rusher_player_id', 'player', rusher_player_id FROM plays
    UNION ALL SELECT 'plays', 'receiver_player_id', 'player', receiver_player_id FROM plays
    UNION ALL SELECT 'injuries', 'player_id', 'player', player_id FROM injuries
    UNION ALL SELECT 'stored_player_games', 'player_id', 'player', player_id FROM stored_player_games
    UNION ALL SELECT 'plays', 'game_id', 'game', game_id FROM plays
    UNION ALL SELECT 'stored_player_games', 'game_id', 'game', game_id FROM stored_player_games
    UNION ALL SELECT 'plays', 'posteam_id', 'team', posteam_id::VARCHAR FROM plays
    UNION ALL SELECT 'plays', 'defteam_id', 'team', defteam_id::VARCHAR FROM plays
),
known(target, missing_id) AS (
    SELECT 'player', player_id FROM rosters
    UNION SELECT 'game', game_id FROM games
    UNION SELECT 'team', team_id::VARCHAR FROM teams
)
SELECT source, column_name, missing_id, count(*) AS n_rows
FROM used ANTI JOIN known USING (target, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY source, column_name, missing_id
