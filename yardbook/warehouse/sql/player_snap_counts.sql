-- The current plays that list each player, out of those of the team that list anybody.
WITH listed AS (
    SELECT DISTINCT game_id, team_id, play_no, player_id
    FROM (
        SELECT game_id, posteam_id AS team_id, play_no, unnest(string_split(offense_players, ';')) AS player_id
        FROM $latest_play_versions
    )
    WHERE team_id IS NOT NULL AND player_id <> ''
)
SELECT *, snaps / team_snaps AS snap_share
FROM (SELECT game_id, team_id, player_id, count(*) AS snaps FROM listed GROUP BY ALL) players
JOIN (SELECT game_id, team_id, count(DISTINCT play_no) AS team_snaps FROM listed GROUP BY ALL) offenses
    USING (game_id, team_id)
