-- The throws of 2025, each given the earlier seasons' completion rate in its ten-yard band of depth.
WITH throws AS (
    SELECT DISTINCT feed_id, season, floor(air_yards / 10) AS band, complete_pass::INT AS completed
    FROM plays
    WHERE pass_attempt = 1 AND isfinite(complete_pass) AND complete_pass IN (0, 1) AND isfinite(air_yards)
)
SELECT feed_id, completed, coalesce(rate, (SELECT avg(completed) FROM throws WHERE season < 2025)) AS probability
FROM throws LEFT JOIN (SELECT band, avg(completed) AS rate FROM throws WHERE season < 2025 GROUP BY band) USING (band)
WHERE season = 2025
