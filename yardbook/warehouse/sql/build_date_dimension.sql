-- One row per day that the schedule spans.
WITH days AS (SELECT unnest(generate_series(min(game_date), max(game_date), INTERVAL 1 DAY))::DATE AS date FROM games),
seasons AS (
    SELECT season, min(game_date) AS first_day, max(game_date) AS last_day,
           min(game_date) FILTER (game_type = 'POST') AS playoffs_from
    FROM games
    WHERE season IS NOT NULL
    GROUP BY season
)
SELECT strftime(date, '%Y%m%d')::INT AS date_key, date, year(date)::SMALLINT AS year, month(date)::TINYINT AS month,
       day(date)::TINYINT AS day, (isodow(date) - 1)::TINYINT AS weekday, (isodow(date) >= 6)::TINYINT AS is_weekend,
       s.season::VARCHAR AS season, coalesce(date >= playoffs_from, false)::TINYINT AS is_playoffs
FROM days LEFT JOIN seasons s ON date BETWEEN first_day AND last_day
QUALIFY row_number() OVER (PARTITION BY date ORDER BY s.season DESC) = 1
