-- Passes, runs and catches under the names of their role's measures.
SELECT game_id, passer_player_id AS player_id, 'pass' AS role, complete_pass AS completions,
       passing_yards AS pass_yards, pass_touchdown AS pass_tds, interception
FROM plays WHERE pass_attempt = 1
UNION ALL BY NAME
SELECT game_id, rusher_player_id AS player_id, 'rush' AS role, rushing_yards, rush_touchdown AS rush_tds
FROM plays WHERE rush_attempt = 1
UNION ALL BY NAME
SELECT game_id, receiver_player_id AS player_id, 'catch' AS role, receiving_yards AS rec_yards, pass_touchdown AS rec_tds
FROM plays WHERE complete_pass = 1
