-- Volume and delays per UTC hour of play time.
SELECT time_bucket(INTERVAL 1 HOUR, played_at, 'UTC') AS window_start, count(*) AS n_rows,
       count(*) FILTER (delay > 3600) AS n_late, avg(delay) AS mean_delay, max(delay) AS max_delay
FROM (SELECT played_at, (epoch_us(received_at) - epoch_us(played_at)) / 1e6 AS delay FROM plays)
WHERE played_at IS NOT NULL
GROUP BY window_start
