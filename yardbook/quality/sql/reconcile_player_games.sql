-- The player-games on which stored facts and plays disagree, within games that both have.
WITH computed AS (SELECT * FROM $player_game_stats),
compared AS (
    SELECT game_id, player_id,
           CASE WHEN p.game_id IS NULL THEN 'only_stored' WHEN s.game_id IS NULL THEN 'only_plays' ELSE 'differs' END
               AS kind,
           CASE WHEN kind = 'differs' THEN concat_ws(',',
               CASE WHEN s.pass_attempts IS DISTINCT FROM p.pass_attempts THEN 'pass_attempts' END,
               CASE WHEN s.pass_completions IS DISTINCT FROM p.completions THEN 'pass_completions' END,
               CASE WHEN s.pass_yards IS DISTINCT FROM p.pass_yards THEN 'pass_yards' END,
               CASE WHEN s.pass_tds IS DISTINCT FROM p.pass_tds THEN 'pass_tds' END,
               CASE WHEN s.interception IS DISTINCT FROM p.interception THEN 'interception' END,
               CASE WHEN s.rush_attempts IS DISTINCT FROM p.rush_attempts THEN 'rush_attempts' END,
               CASE WHEN s.rush_yards IS DISTINCT FROM p.rushing_yards THEN 'rush_yards' END,
               CASE WHEN s.rush_tds IS DISTINCT FROM p.rush_tds THEN 'rush_tds' END,
               CASE WHEN s.receptions IS DISTINCT FROM p.receptions THEN 'receptions' END,
               CASE WHEN s.rec_yards IS DISTINCT FROM p.rec_yards THEN 'rec_yards' END,
               CASE WHEN s.rec_tds IS DISTINCT FROM p.rec_tds THEN 'rec_tds' END,
               CASE WHEN s.total_tds IS DISTINCT FROM p.total_tds THEN 'total_tds' END
           ) END AS changed,
           coalesce(p.pass_yards + p.rushing_yards + p.rec_yards, 0)
               - coalesce(s.pass_yards, 0) - coalesce(s.rush_yards, 0) - coalesce(s.rec_yards, 0) AS yards_gap
    FROM stored_player_games s FULL JOIN computed p USING (game_id, player_id)
)
SELECT * FROM compared
WHERE changed IS DISTINCT FROM ''
  AND game_id IN (SELECT game_id FROM stored_player_games INTERSECT SELECT game_id FROM computed)
