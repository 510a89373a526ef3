-- The latest report of the week before kickoff for each player named in a game.
WITH appearances AS (
    SELECT DISTINCT game_id, player_id, kickoff_at
    FROM $play_mentions mentions
    JOIN (SELECT game_id, min(played_at) AS kickoff_at FROM plays GROUP BY game_id) kickoffs USING (game_id)
)
SELECT game_id, a.player_id, kickoff_at, reported_at, status, injury_type
FROM appearances a
LEFT JOIN injuries i
    ON i.player_id = a.player_id AND epoch_us(kickoff_at) - epoch_us(reported_at) BETWEEN 0 AND 168 * 3600000000
QUALIFY row_number() OVER (
    PARTITION BY game_id, a.player_id ORDER BY reported_at DESC, status NULLS LAST, injury_type NULLS LAST
) = 1
