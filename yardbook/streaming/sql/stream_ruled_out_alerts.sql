-- The plays that name a player within 144 hours of a report that ruled them out.
SELECT DISTINCT feed_id, player_id, reported_at, game_id, played_at
FROM $play_mentions mentions JOIN injuries USING (player_id)
WHERE lower(trim(status, ' ')) = 'out' AND epoch_us(played_at) - epoch_us(reported_at) BETWEEN 0 AND 144 * 3600000000
