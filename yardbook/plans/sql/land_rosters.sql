-- The rosters of the recent seasons.
SELECT * FROM rosters WHERE season IN (2024, 2025)
