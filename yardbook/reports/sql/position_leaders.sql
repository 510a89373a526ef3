-- The first ten places by total yards in each season and position.
WITH totals AS (
    SELECT season, coalesce(position, 'UNK') AS position, player_id, full_name, count(*) AS n_games,
           sum(coalesce(pass_yards, 0)::BIGINT + coalesce(rush_yards, 0) + coalesce(rec_yards, 0))::BIGINT
               AS total_yards
    FROM stored_player_games JOIN games USING (game_id) LEFT JOIN stored_players USING (player_id)
    WHERE season IS NOT NULL
    GROUP BY ALL
)
SELECT season, position, (rank() OVER (PARTITION BY season, position ORDER BY total_yards DESC))::INT AS place,
       player_id, full_name, n_games, total_yards
FROM totals
QUALIFY place <= 10
