-- Each corrected play's first version against its current one.
WITH originals AS (FROM plays QUALIFY row_number() OVER (PARTITION BY game_id, play_no ORDER BY feed_id) = 1)
SELECT game_id, play_no, o.feed_id AS original_feed_id, c.feed_id AS current_feed_id,
       concat_ws(',',
           CASE WHEN o.passer_player_id IS DISTINCT FROM c.passer_player_id THEN 'passer_player_id' END,
           CASE WHEN o.pass_attempt IS DISTINCT FROM c.pass_attempt THEN 'pass_attempt' END,
           CASE WHEN o.complete_pass IS DISTINCT FROM c.complete_pass THEN 'complete_pass' END,
           CASE WHEN o.passing_yards IS DISTINCT FROM c.passing_yards THEN 'passing_yards' END,
           CASE WHEN o.pass_touchdown IS DISTINCT FROM c.pass_touchdown THEN 'pass_touchdown' END,
           CASE WHEN o.interception IS DISTINCT FROM c.interception THEN 'interception' END,
           CASE WHEN o.rusher_player_id IS DISTINCT FROM c.rusher_player_id THEN 'rusher_player_id' END,
           CASE WHEN o.rush_attempt IS DISTINCT FROM c.rush_attempt THEN 'rush_attempt' END,
           CASE WHEN o.rushing_yards IS DISTINCT FROM c.rushing_yards THEN 'rushing_yards' END,
           CASE WHEN o.rush_touchdown IS DISTINCT FROM c.rush_touchdown THEN 'rush_touchdown' END,
           CASE WHEN o.receiver_player_id IS DISTINCT FROM c.receiver_player_id THEN 'receiver_player_id' END,
           CASE WHEN o.receiving_yards IS DISTINCT FROM c.receiving_yards THEN 'receiving_yards' END
       ) AS changed,
       epoch_us(c.received_at) // 1000000 - epoch_us(o.received_at) // 1000000 AS seconds_later
FROM originals o JOIN $latest_play_versions c USING (game_id, play_no)
WHERE n_versions > 1
