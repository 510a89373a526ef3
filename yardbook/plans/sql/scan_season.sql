-- The injury reports filed under season 2025.
SELECT * FROM injuries WHERE load_season = 2025
