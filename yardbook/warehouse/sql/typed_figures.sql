-- One row per figure of a scorer's line, as text and as a number, which is null for junk.
SELECT line_id, game_id, player_id, figure, text,
       CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END AS number
FROM stat_lines
UNPIVOT INCLUDE NULLS (text FOR figure IN (
    pass_attempts, pass_completions, pass_yards, pass_tds, interception, rush_attempts, rushing_yards, rush_tds,
    receptions, rec_yards, rec_tds, total_tds
))
