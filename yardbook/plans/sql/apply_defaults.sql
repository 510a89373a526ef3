-- The staged players as new rows of the player dimension.
SELECT * EXCLUDE (row_id), NULL::INT AS height_cm, NULL::INT AS weight_kg, 1::TINYINT AS active,
       NULL::BIGINT AS current_team_id,
       TIMESTAMPTZ '2026-01-15 00:00:00+00' AS created_at, TIMESTAMPTZ '2026-01-15 00:00:00+00' AS updated_at
FROM $stage_players
