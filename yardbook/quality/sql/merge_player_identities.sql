-- Each id with the smallest id that a chain of shared codes, or of equal names and birth dates, leads to.
WITH RECURSIVE entries AS (
    SELECT player_id, nullif(registry_code, '') AS code, nullif(lower(trim(first_name, ' ')), '') AS first_name,
           nullif(lower(trim(last_name, ' ')), '') AS last_name, birth_date
    FROM rosters
    WHERE player_id IS NOT NULL
),
links AS MATERIALIZED (
    SELECT a.player_id AS here, b.player_id AS there FROM entries a JOIN entries b USING (code)
    UNION
    SELECT a.player_id, b.player_id FROM entries a JOIN entries b USING (first_name, last_name, birth_date)
),
reached(player_id, origin) AS (
    SELECT DISTINCT player_id, player_id FROM entries ANTI JOIN links ON here = player_id AND there < here
    UNION
    SELECT there, origin FROM reached JOIN links ON here = player_id
)
SELECT player_id, min(origin) AS person_id, count(*) OVER (PARTITION BY min(origin)) AS n_ids
FROM reached
GROUP BY player_id
