-- The injury reports delivered for the recent seasons.
SELECT * FROM injuries WHERE load_season IN (2024, 2025)
