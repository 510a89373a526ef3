-- Each dated game with the player's recent mean, career total and personal best.
SELECT *, avg(yards) OVER (career ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS prior_avg,
       (sum(yards) OVER career)::BIGINT AS career_yards,
       coalesce(yards > max(yards) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_best
FROM (
    SELECT player_id, game_id, date_key,
           coalesce(pass_yards, 0)::BIGINT + coalesce(rush_yards, 0) + coalesce(rec_yards, 0) AS yards
    FROM stored_player_games
    WHERE date_key IS NOT NULL
)
WINDOW career AS (PARTITION BY player_id ORDER BY date_key, game_id)
