-- The injury reports of all seasons in the types of their table.
SELECT * EXCLUDE (load_season) FROM $storable_injuries
