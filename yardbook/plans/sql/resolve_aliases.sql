-- The scorers' lines under the staging names.
SELECT * RENAME (pass_completions AS completions, rushing_yards AS rush_yards) FROM stat_lines
