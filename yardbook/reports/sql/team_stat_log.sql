-- Each team's games in date order, beside the opponent's yards and turnovers.
WITH facts AS (SELECT * FROM $build_team_game_facts)
SELECT own.team_id, own.game_id,
       row_number() OVER (PARTITION BY own.team_id ORDER BY own.date_key NULLS LAST, own.game_id)::INT AS game_no,
       own.date_key, own.opponent_team_id, own.points_scored, own.points_allowed, own.win_flag, own.total_yards,
       own.passing_yards, own.rushing_yards, own.turnovers, own.time_of_possession_sec,
       other.total_yards AS yards_allowed, other.turnovers AS takeaways
FROM facts own
LEFT JOIN facts other ON other.game_id = own.game_id AND other.team_id = own.opponent_team_id
