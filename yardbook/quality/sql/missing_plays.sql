-- The runs of play numbers that lie below a game's highest one and never arrived.
SELECT game_id, lag(play_no, 1, 0) OVER (PARTITION BY game_id ORDER BY play_no) + 1 AS first_play_no,
       play_no - 1 AS last_play_no, play_no - first_play_no AS n_plays
FROM plays
WHERE game_id IS NOT NULL AND play_no >= 1
QUALIFY n_plays > 0
