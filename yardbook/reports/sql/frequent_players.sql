-- The ids that hold at least a thousandth of a role's rows.
SELECT role, player_id, count(*) AS approx_rows, (sum(count(*)) OVER (PARTITION BY role))::BIGINT AS role_rows
FROM (SELECT passer_player_id AS passer, rusher_player_id AS rusher, receiver_player_id AS receiver FROM plays)
UNPIVOT (player_id FOR role IN (passer, rusher, receiver))
GROUP BY role, player_id
QUALIFY approx_rows * 1000 >= role_rows
