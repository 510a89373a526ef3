-- The delivery with the highest feed_id of each play.
SELECT *, count(DISTINCT feed_id) OVER play AS n_versions, count(*) OVER play AS n_deliveries
FROM plays
WHERE game_id IS NOT NULL AND play_no IS NOT NULL
WINDOW play AS (PARTITION BY game_id, play_no)
QUALIFY row_number() OVER (PARTITION BY game_id, play_no ORDER BY feed_id DESC) = 1
