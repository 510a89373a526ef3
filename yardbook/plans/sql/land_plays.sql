-- The plays of the recent seasons, with doubles as floats.
SELECT * REPLACE (
    pass_attempt::FLOAT AS pass_attempt, complete_pass::FLOAT AS complete_pass,
    rush_attempt::FLOAT AS rush_attempt, pass_touchdown::FLOAT AS pass_touchdown,
    rush_touchdown::FLOAT AS rush_touchdown, interception::FLOAT AS interception,
    fumble_lost::FLOAT AS fumble_lost, passing_yards::FLOAT AS passing_yards,
    rushing_yards::FLOAT AS rushing_yards, receiving_yards::FLOAT AS receiving_yards,
    air_yards::FLOAT AS air_yards, wind_mph::FLOAT AS wind_mph
)
FROM plays
WHERE season IN (2024, 2025)
