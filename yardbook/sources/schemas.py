"""Feed schemas for sources that need an explicit schema: streams, CSV and JSON."""

PLAYS_SCHEMA = """
    feed_id bigint, game_id string, play_no int, season int, week int, game_date date,
    posteam_id bigint, defteam_id bigint, drive int, qtr int, down int, ydstogo int,
    yardline_100 int, game_seconds_remaining int, play_seconds int, score_differential int,
    play_type string, passer_player_id string, rusher_player_id string, receiver_player_id string,
    fumbler_player_id string, pass_attempt double, complete_pass double, rush_attempt double,
    pass_touchdown double, rush_touchdown double, interception double, fumble_lost double,
    passing_yards double, rushing_yards double, receiving_yards double, air_yards double,
    wind_mph double, offense_players string, description string, played_at timestamp,
    received_at timestamp
"""

ROSTERS_SCHEMA = """
    row_id bigint, season int, player_id string, first_name string, last_name string,
    position string, birth_date date, team_id bigint, height_in double, weight_lb double,
    registry_code string
"""

INJURIES_SCHEMA = """
    player_id string, season string, week string, injury_type string, status string,
    practice_status string, team_id bigint, reported_at timestamp, load_season int
"""

FEED_SCHEMAS = {
    "plays": PLAYS_SCHEMA,
    "rosters": ROSTERS_SCHEMA,
    "injuries": INJURIES_SCHEMA,
}

# The season partition column of each feed. Injuries use `load_season` because their `season` is free text.
SEASON_COLUMNS = {"plays": "season", "rosters": "season", "injuries": "load_season"}
