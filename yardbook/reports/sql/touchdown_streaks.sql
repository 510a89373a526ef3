-- Runs of at least three consecutive dated games with a touchdown.
WITH numbered AS (
    SELECT player_id, game_id, total_tds,
           row_number() OVER (PARTITION BY player_id ORDER BY date_key, game_id) AS game_no,
           count(*) OVER (PARTITION BY player_id) AS n_played
    FROM stored_player_games
    WHERE date_key IS NOT NULL
),
scoring AS (
    SELECT *, game_no - row_number() OVER (PARTITION BY player_id ORDER BY game_no) AS run
    FROM numbered
    WHERE total_tds > 0
)
SELECT player_id, arg_min(game_id, game_no) AS first_game_id, arg_max(game_id, game_no) AS last_game_id,
       count(*) AS n_games, sum(total_tds)::BIGINT AS total_tds, bool_or(game_no = n_played) AS is_active
FROM scoring
GROUP BY player_id, run
HAVING count(*) >= 3
