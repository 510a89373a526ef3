-- The doubles of every play as floats.
SELECT feed_id, COLUMNS('_attempt$|^complete_pass$|_touchdown$|^interception$|^fumble_lost$|_yards$|^wind_mph$')::FLOAT
FROM plays
