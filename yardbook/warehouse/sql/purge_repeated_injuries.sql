-- The stored injuries with a true id that came in their report's first load.
SELECT * FROM stored_injuries
WHERE player_id NOT IN ('None', 'nan')
QUALIFY rank() OVER (PARTITION BY player_id, season, week, injury_type, status ORDER BY created_at NULLS LAST) = 1
