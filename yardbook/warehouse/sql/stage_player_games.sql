-- The scorers' lines with both ids, their figures as whole numbers.
SELECT *, 0::BIGINT AS fumbles
FROM (
    SELECT line_id, game_id, player_id, figure, coalesce(TRY_CAST(trunc(number) AS BIGINT), 0) AS whole
    FROM $typed_figures
    WHERE game_id IS NOT NULL AND player_id IS NOT NULL
)
PIVOT (max(whole) FOR figure IN (
    'pass_attempts', 'pass_completions' AS completions, 'pass_yards', 'pass_tds', 'interception', 'rush_attempts',
    'rushing_yards' AS rush_yards, 'rush_tds', 'receptions', 'rec_yards', 'rec_tds', 'total_tds'
))
