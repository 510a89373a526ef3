-- The player dimension after the rosters of 2025 are merged into it.
WITH season_rosters AS (SELECT * FROM rosters WHERE season = 2025),
staged AS (WITH rosters AS (SELECT * FROM season_rosters) SELECT * FROM $stage_players),
batch AS (
    SELECT *, TIMESTAMPTZ '2026-01-15 00:00:00+00' AS loaded_at
    FROM staged
    WHERE NOT EXISTS (
        FROM staged
        WHERE length(player_id) > 20 OR length(first_name) > 100 OR length(last_name) > 100
           OR length(full_name) > 200 OR length(position) > 10
    )
    QUALIFY row_id = max(row_id) OVER (PARTITION BY player_id)
)
SELECT * FROM stored_players ANTI JOIN batch USING (player_id)
UNION ALL
SELECT b.player_id, b.first_name, b.last_name, b.full_name, b.position, b.birth_date, s.height_cm, s.weight_kg,
       1::TINYINT, s.current_team_id, if(s.player_id IS NULL, loaded_at, s.created_at), loaded_at
FROM batch b LEFT JOIN stored_players s USING (player_id)
