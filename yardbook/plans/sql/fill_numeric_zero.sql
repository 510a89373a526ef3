-- The play columns of the roll-up, with 0 for null and NaN.
SELECT feed_id, game_id,
       passer_player_id,
       if(isfinite(pass_attempt), pass_attempt, 0) AS pass_attempt,
       if(isfinite(complete_pass), complete_pass, 0) AS complete_pass,
       if(isfinite(passing_yards), passing_yards, 0) AS passing_yards,
       if(isfinite(pass_touchdown), pass_touchdown, 0) AS pass_touchdown,
       if(isfinite(interception), interception, 0) AS interception,
       rusher_player_id,
       if(isfinite(rush_attempt), rush_attempt, 0) AS rush_attempt,
       if(isfinite(rushing_yards), rushing_yards, 0) AS rushing_yards,
       if(isfinite(rush_touchdown), rush_touchdown, 0) AS rush_touchdown,
       receiver_player_id,
       if(isfinite(receiving_yards), receiving_yards, 0) AS receiving_yards
FROM plays
