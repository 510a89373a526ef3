-- The most frequent teams among a player's plays in a game, and their fumbles.
WITH named AS (
    SELECT game_id, posteam_id, defteam_id, fumbler_player_id,
           unnest(list_distinct([passer_player_id, rusher_player_id, receiver_player_id, fumbler_player_id]))
               AS player_id
    FROM plays
    WHERE game_id IS NOT NULL
),
own AS (
    SELECT game_id, player_id, posteam_id AS team_id
    FROM named
    WHERE posteam_id IS NOT NULL
    GROUP BY game_id, player_id, posteam_id
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY count(*) DESC, posteam_id) = 1
),
other AS (
    SELECT game_id, player_id, defteam_id AS opponent_team_id
    FROM named LEFT JOIN own USING (game_id, player_id)
    WHERE defteam_id IS NOT NULL AND defteam_id IS DISTINCT FROM team_id
    GROUP BY game_id, player_id, defteam_id
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY count(*) DESC, defteam_id) = 1
)
SELECT game_id, player_id, team_id, opponent_team_id, count(*) FILTER (fumbler_player_id = player_id) AS fumbles
FROM named LEFT JOIN own USING (game_id, player_id) LEFT JOIN other USING (game_id, player_id)
GROUP BY game_id, player_id, team_id, opponent_team_id
