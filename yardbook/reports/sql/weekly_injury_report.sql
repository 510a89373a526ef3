-- Players per team and week by the status of their last report.
WITH reports AS (
    SELECT team_id, date_trunc('week', make_timestamp(epoch_us(reported_at)))::DATE AS week_start,
           player_id, reported_at,
           coalesce(list_position(['out', 'doubtful', 'questionable'], lower(trim(status, ' '))), 4) AS gravity
    FROM injuries
    WHERE player_id IS NOT NULL AND team_id IS NOT NULL AND reported_at IS NOT NULL
)
SELECT team_id, week_start, count(*) FILTER (gravity = 1) AS n_out, count(*) FILTER (gravity = 2) AS n_doubtful,
       count(*) FILTER (gravity = 3) AS n_questionable, count(*) FILTER (gravity = 4) AS n_other
FROM (
    FROM reports
    QUALIFY row_number() OVER (PARTITION BY team_id, week_start, player_id ORDER BY reported_at DESC, gravity) = 1
)
GROUP BY team_id, week_start
