-- Every injury row with its season and week also as numbers, which are null for junk.
SELECT *,
       CASE WHEN regexp_full_match(season, pattern) AND isfinite(TRY_CAST(season AS DOUBLE))
            THEN TRY_CAST(season AS DOUBLE) END AS season_number,
       CASE WHEN regexp_full_match(week, pattern) AND isfinite(TRY_CAST(week AS DOUBLE))
            THEN TRY_CAST(week AS DOUBLE) END AS week_number
FROM (SELECT *, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS pattern FROM injuries)
