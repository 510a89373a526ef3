-- Typed weeks beside their staged value.
SELECT player_id, week AS as_typed, week_number AS week FROM $numbered_injuries
