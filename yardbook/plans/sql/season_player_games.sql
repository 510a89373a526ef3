-- Each season's player-games, computed from that season's plays alone, and whether each breaks a limit.
SELECT *,
       length(game_id) > 20 OR length(player_id) > 20
           OR greatest(*COLUMNS(* EXCLUDE (game_id, player_id, date_key))) > 2147483647
           OR least(*COLUMNS(* EXCLUDE (game_id, player_id, date_key))) < -2147483648 AS oversized
FROM (
    WITH filed AS (SELECT * REPLACE (season || '/' || game_id AS game_id) FROM plays)
    SELECT * REPLACE (substr(game_id, strpos(game_id, '/') + 1) AS game_id), split_part(game_id, '/', 1)::INT AS season
    FROM (WITH plays AS (SELECT * FROM filed) SELECT * FROM $dated_player_games)
) lines
