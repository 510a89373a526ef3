-- The curated player-games of season 2025, from that season's plays alone.
WITH season_plays AS (SELECT * FROM plays WHERE season = 2025)
SELECT * FROM (WITH plays AS (SELECT * FROM season_plays) SELECT * FROM $dated_player_games)
