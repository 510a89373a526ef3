-- The mean throws, carries and catches of each player with at least three games.
SELECT player_id, avg(coalesce(pass_attempts, 0)) AS passes, avg(coalesce(rush_attempts, 0)) AS carries,
       avg(coalesce(receptions, 0)) AS catches
FROM stored_player_games
GROUP BY player_id
HAVING count(*) >= 3
