-- Typed passing yards beside their staged value.
SELECT line_id, text AS as_typed, coalesce(TRY_CAST(trunc(number) AS BIGINT), 0) AS pass_yards
FROM $typed_figures
WHERE figure = 'pass_yards'
