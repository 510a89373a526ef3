-- The plays that break a rule, with the rules that they break.
SELECT feed_id, game_id, play_no,
       concat_ws(',',
           CASE WHEN game_id IS NULL THEN 'no_game' END,
           CASE WHEN pass_attempt NOT IN (0, 1) OR rush_attempt NOT IN (0, 1) OR complete_pass NOT IN (0, 1)
                     OR isnan(pass_attempt) OR isnan(rush_attempt) OR isnan(complete_pass) THEN 'bad_flag' END,
           CASE WHEN pass_attempt = 1 AND passer_player_id IS NULL OR rush_attempt = 1 AND rusher_player_id IS NULL
                     OR complete_pass = 1 AND receiver_player_id IS NULL THEN 'no_player' END,
           CASE WHEN rush_attempt = 1 AND isfinite(rushing_yards) IS NOT TRUE
                     OR complete_pass = 1 AND isfinite(receiving_yards) IS NOT TRUE THEN 'no_yards' END,
           CASE WHEN isfinite(passing_yards) AND abs(passing_yards) > 99
                     OR isfinite(rushing_yards) AND abs(rushing_yards) > 99
                     OR isfinite(receiving_yards) AND abs(receiving_yards) > 99 THEN 'yards_range' END,
           CASE WHEN pass_attempt = 1 AND rush_attempt = 1 THEN 'pass_and_rush' END
       ) AS reasons
FROM plays
WHERE reasons <> ''
