-- The passes with which each thousand career yards was first reached.
WITH careers AS (
    SELECT passer_player_id AS player_id, feed_id, game_id, played_at, row_number() OVER career AS attempt_no,
           sum(if(isfinite(passing_yards), passing_yards, 0)) OVER career AS career_yards
    FROM $latest_play_versions
    WHERE pass_attempt = 1 AND passer_player_id IS NOT NULL AND played_at IS NOT NULL
    WINDOW career AS (PARTITION BY passer_player_id ORDER BY played_at, feed_id)
)
SELECT player_id, milestone, feed_id, game_id, played_at, attempt_no, career_yards
FROM (SELECT *, floor(career_yards / 1000)::BIGINT * 1000 AS milestone FROM careers)
WHERE milestone >= 1000
QUALIFY milestone > coalesce(
    max(milestone) OVER (PARTITION BY player_id ORDER BY attempt_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0
)
