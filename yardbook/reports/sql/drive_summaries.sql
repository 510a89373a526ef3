-- The current plays rolled up to drives.
SELECT game_id, drive,
       first(posteam_id ORDER BY play_no) FILTER (down IS NOT NULL) AS posteam_id,
       first(yardline_100 ORDER BY play_no) FILTER (down IS NOT NULL) AS start_yardline,
       count(*) AS n_plays,
       sum(if(isfinite(passing_yards), passing_yards, 0) + if(isfinite(rushing_yards), rushing_yards, 0)) AS yards,
       coalesce(sum(play_seconds), 0)::BIGINT AS seconds,
       CASE WHEN bool_or(pass_touchdown = 1 OR rush_touchdown = 1) THEN 'touchdown'
            WHEN bool_or(interception = 1 OR fumble_lost = 1) THEN 'turnover'
            WHEN last(play_type ORDER BY play_no) IN ('punt', 'field_goal') THEN last(play_type ORDER BY play_no)
            ELSE 'other' END AS outcome
FROM $latest_play_versions
WHERE drive IS NOT NULL
GROUP BY game_id, drive
