-- The scorers' twelve figures and the fumbles that they do not type.
SELECT * EXCLUDE (game_id, player_id, sent_at), 0 AS fumbles FROM $resolve_aliases
