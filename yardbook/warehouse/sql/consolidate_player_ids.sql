-- Each person's name, games, injury reports and yards once all their ids are one.
WITH persons AS (SELECT * FROM $merge_player_identities),
players AS (
    SELECT coalesce(person_id, player_id) AS person, full_name, position
    FROM stored_players LEFT JOIN persons USING (player_id)
    QUALIFY row_number() OVER (PARTITION BY person ORDER BY updated_at DESC NULLS LAST, player_id) = 1
), lines AS (
    SELECT coalesce(person_id, player_id) AS person,
           coalesce(pass_yards, 0)::BIGINT + coalesce(rush_yards, 0) + coalesce(rec_yards, 0) AS yards
    FROM stored_player_games LEFT JOIN persons USING (player_id)
    QUALIFY row_number() OVER (PARTITION BY game_id, person ORDER BY updated_at DESC NULLS LAST, player_id) = 1
), careers AS (
    SELECT person, count(*) AS n_games, sum(yards)::BIGINT AS yards FROM lines GROUP BY person
), reports AS (
    SELECT coalesce(person_id, player_id) AS person, count(*) AS n_reports
    FROM stored_injuries LEFT JOIN persons USING (player_id)
    WHERE player_id IS NOT NULL
    GROUP BY person
)
SELECT person AS player_id, full_name, position, coalesce(n_games, 0) AS n_player_games,
       coalesce(n_reports, 0) AS n_injuries, coalesce(yards, 0) AS total_yards
FROM players FULL JOIN careers USING (person) FULL JOIN reports USING (person)
