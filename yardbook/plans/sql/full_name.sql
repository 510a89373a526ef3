-- Both names of every roster entry, joined.
SELECT row_id, first_name || ' ' || last_name AS full_name FROM rosters
