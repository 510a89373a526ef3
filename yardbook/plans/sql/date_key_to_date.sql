-- Every stored date key beside its date.
SELECT game_id, player_id, date_key,
       CASE WHEN date_key BETWEEN 10000000 AND 99999999 THEN try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE END
           AS game_date
FROM stored_player_games
