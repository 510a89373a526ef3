-- The audit columns of the player dimension after a merge.
SELECT player_id, created_at, updated_at FROM $upsert_players
