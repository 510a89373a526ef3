-- The hundred best player-games by passing, rushing and receiving yards.
SELECT (row_number() OVER (
           ORDER BY pass_yards DESC NULLS LAST, rush_yards DESC NULLS LAST, rec_yards DESC NULLS LAST,
                    game_id, player_id
       ))::INT AS place,
       game_id, player_id, pass_yards, rush_yards, rec_yards
FROM stored_player_games
QUALIFY place <= 100
