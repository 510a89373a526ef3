-- The eleven tables after the stored rows are taken over.
SELECT table_name, n_columns, primary_key, coalesce(n_rows, 0) AS n_rows
FROM (VALUES
    ('dim_date', 9, 'date_key'), ('dim_team', 7, 'team_id'), ('dim_player', 12, 'player_id'),
    ('dim_game', 11, 'game_id'), ('fact_team_game', 14, 'game_id,team_id'),
    ('fact_player_game', 22, 'game_id,player_id'), ('fact_player_injury', 6, NULL), ('stg_players', 6, NULL),
    ('stg_player_game', 15, NULL), ('stg_injuries', 5, NULL), ('meta_run_state', 6, 'job_name')
) declared(table_name, n_columns, primary_key)
LEFT JOIN $table_counts counts USING (table_name)
