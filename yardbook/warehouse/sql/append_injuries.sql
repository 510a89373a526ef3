-- The stored injuries and those reports of 2025 that they do not hold yet.
SELECT * FROM stored_injuries
UNION ALL
SELECT *, TIMESTAMPTZ '2026-01-15 00:00:00+00'
FROM (
    SELECT * EXCLUDE (load_season) FROM $storable_injuries WHERE load_season = 2025
    EXCEPT ALL
    SELECT * EXCLUDE (created_at) FROM stored_injuries
)
