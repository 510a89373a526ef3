-- Weighted PageRank over completed passes after twenty iterations.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT player_id, partner_id, count(*) AS passes, sum(count(*)) OVER (PARTITION BY player_id) AS weight
    FROM (
        SELECT unnest([passer_player_id, receiver_player_id]) AS player_id,
               unnest([receiver_player_id, passer_player_id]) AS partner_id
        FROM plays
        WHERE complete_pass = 1 AND passer_player_id <> receiver_player_id
    )
    GROUP BY player_id, partner_id
),
scores(iteration, player_id, score) AS (
    SELECT DISTINCT 0, player_id, 1::DOUBLE FROM links
    UNION ALL
    SELECT iteration + 1, partner_id, 0.15 + 0.85 * sum(score * passes / weight)
    FROM scores JOIN links USING (player_id)
    WHERE iteration < 20
    GROUP BY iteration, partner_id
)
SELECT player_id, count(*) AS n_partners, sum(passes)::BIGINT AS weight, score
FROM links JOIN scores USING (player_id)
WHERE iteration = 20
GROUP BY player_id, score
