"""The command line. It exits with 2 for missing input, 3 for storage errors and refused batches, 1 otherwise."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from yardbook import catalog
from yardbook.errors import get_exit_code
from yardbook.plans.backfill import backfill
from yardbook.plans.enrich import enrich
from yardbook.plans.land import LANDERS
from yardbook.plans.load import load_season
from yardbook.plans.refresh import refresh_from_raw
from yardbook.plans.transform import (
    CURATION_SPECS,
    CURRENT_SEASON,
    FAILED,
    transform_season,
)
from yardbook.quality.identities import resolve_player_identities
from yardbook.reports import careers, injuries, lookups, teams
from yardbook.session import build_session
from yardbook.sources.database import SAVE_MODES, database_from_config
from yardbook.sources.feeds import DataFolder, read_feed, read_files
from yardbook.sources.files import Folder
from yardbook.sources.raw import RawZone
from yardbook.sources.seasons import SeasonStore
from yardbook.sources.table import Table
from yardbook.streaming import alerts
from yardbook.streaming import players as player_streams
from yardbook.streaming import plays as play_streams
from yardbook.warehouse import clustering, consolidation, corrections
from yardbook.warehouse.store import Warehouse
from yardbook.warehouse.tables import (
    ALL_TABLES,
    DIM_GAME,
    DIM_PLAYER,
    DIM_TEAM,
    FACT_PLAYER_GAME,
    FACT_PLAYER_INJURY,
    FACT_TEAM_GAME,
    STAGING_TABLES,
)
from yardbook.warehouse.workspace import take_over

log = logging.getLogger(__name__)

# Each live job with the feeds that it reads.
STREAMS = {
    "land-plays": (play_streams.land, ["plays"]),
    "player-games": (play_streams.player_game_stats, ["plays"]),
    "team-yards": (play_streams.corrected_team_yards, ["plays"]),
    "feed-delays": (play_streams.feed_delays, ["plays"]),
    "game-sessions": (play_streams.game_sessions, ["plays"]),
    "players": (player_streams.current_players, ["rosters"]),
    "injury-status": (player_streams.injury_status, ["injuries"]),
    "alerts": (alerts.ruled_out, ["plays", "injuries"]),
}


class Home:
    """The folder that holds an installation's raw zone, curated zone and warehouse."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = RawZone(spark, f"{self.root}/raw")
        self.curated = SeasonStore(spark, f"{self.root}/curated")
        self.warehouse = Warehouse(spark, f"{self.root}/warehouse")
        self.quarantine = Table(spark, f"{self.root}/quarantined_stat_lines")
        self.refreshed = Table(spark, f"{self.root}/refreshed_player_games")


def _land(home: Home, args: argparse.Namespace) -> None:
    """land a delivery in the raw zone, replacing the given seasons"""
    delivery = read_feed(
        home.spark, args.feed, args.source, args.format, dict(args.rename)
    )
    for season, location in LANDERS[args.feed](
        home.raw, delivery, args.seasons
    ).items():
        print(season, location)


def _transform(home: Home, args: argparse.Namespace) -> None:
    """make a season's curated datasets from the raw zone"""
    outcomes = transform_season(home.raw, home.curated, args.season)
    for each in outcomes:
        print(
            each.dataset,
            each.status,
            each.error or f"{each.n_rows} rows at {each.location}",
        )
    for each in outcomes:
        if each.status == FAILED:
            raise each.error


def _create(home: Home, args: argparse.Namespace) -> DataFrame:
    """create the warehouse's missing tables and list them all"""
    if args.take_over:
        take_over(home.warehouse, args.take_over, args.reset)
    else:
        home.warehouse.create(args.reset)
    return home.warehouse.describe()


def _load(home: Home, args: argparse.Namespace) -> DataFrame:
    """load a curated season into the warehouse"""
    report = load_season(
        home.curated,
        home.warehouse,
        args.season,
        skip_injuries=args.skip_injuries,
        legacy=args.legacy,
    )
    if report.error:
        raise report.error
    return report.summary(home.warehouse)


def _backfill(home: Home, args: argparse.Namespace) -> None:
    """land, transform and load many seasons from a data folder"""
    for result in backfill(
        DataFolder(home.spark, args.data),
        home.raw,
        home.curated,
        home.warehouse,
        args.seasons,
    ):
        print(result.season, result.status)


def _enrich(home: Home, args: argparse.Namespace) -> DataFrame:
    """fill the tables and columns that a load leaves empty"""
    enrich(
        home.warehouse,
        *map(
            DataFolder(home.spark, args.data).read,
            ("plays", "rosters", "games", "teams"),
        ),
    )
    return home.warehouse.describe()


def _correct(home: Home, args: argparse.Namespace) -> None:
    """merge scorers' lines into the player-game facts"""
    corrections.upsert_stat_lines(
        home.warehouse, read_files(home.spark, args.lines), home.quarantine
    )


def _repair(home: Home, args: argparse.Namespace) -> None:
    """remove false ids and rerun copies from the injury table"""
    corrections.repair_injuries(home.warehouse)


def _score(home: Home, args: argparse.Namespace) -> None:
    """compute the fantasy points of all player-games"""
    corrections.recompute_fantasy_points(
        home.warehouse, corrections.STANDARD_SCORING | dict(args.weight)
    )


def _consolidate(home: Home, args: argparse.Namespace) -> None:
    """give each person of the landed rosters one id throughout the warehouse"""
    consolidation.consolidate_ids(
        home.warehouse, resolve_player_identities(home.raw.read("rosters"))
    )


def _cluster(home: Home, args: argparse.Namespace) -> None:
    """lay out the player facts for reads by player, game or date"""
    clustering.cluster_facts(home.warehouse, args.files)


def _refresh(home: Home, args: argparse.Namespace) -> DataFrame:
    """recompute the statistics of games with plays landed since the last refresh"""
    return refresh_from_raw(home.refreshed, home.raw).groupBy("refreshed").count()


def _export(home: Home, args: argparse.Namespace) -> None:
    """write warehouse tables to the database at spark.yardbook.jdbc.url"""
    database = database_from_config(home.spark)
    for spec in ALL_TABLES:
        if spec.name in args.tables:
            database.write(home.warehouse.read(spec), spec.name, args.mode)
            print(spec.name, database.count(spec.name))


def _stream(home: Home, args: argparse.Namespace) -> DataFrame:
    """start or resume a live job on a data folder's feeds"""
    define, feeds = STREAMS[args.job]
    if define is play_streams.land:
        define = partial(define, into=home.raw.stream_path)
    data = DataFolder(home.spark, args.data)
    job = define(
        *(data.stream(feed, args.files_per_batch) for feed in feeds),
        f"{home.root}/live/{args.job}",
    )
    job.start(args.every).awaitTermination()
    return job.read()


def _leaders(home: Home, args: argparse.Namespace) -> DataFrame:
    """show the best player-games by yards"""
    return lookups.yardage_leaders(home.warehouse.read(FACT_PLAYER_GAME), args.top)


def _game_log(home: Home, args: argparse.Namespace) -> DataFrame:
    """show one player's games"""
    return careers.build_game_log(
        home.warehouse.read(FACT_PLAYER_GAME), args.player_id
    ).orderBy("game_no")


def _box_score(home: Home, args: argparse.Namespace) -> DataFrame:
    """show one game's lines"""
    return lookups.box_scores(
        home.warehouse.read_game(FACT_PLAYER_GAME, args.game_id),
        home.warehouse.read(DIM_PLAYER),
    )


def _between(home: Home, args: argparse.Namespace) -> DataFrame:
    """show the player-games between two YYYYMMDD keys"""
    return lookups.games_between(
        home.warehouse.read(FACT_PLAYER_GAME), args.first, args.last
    )


def _find(home: Home, args: argparse.Namespace) -> DataFrame:
    """search the players, ignoring case and accents"""
    return lookups.find_players(
        home.warehouse.read(DIM_PLAYER), args.last_name, args.position, args.active
    )


def _injuries(home: Home, args: argparse.Namespace) -> DataFrame:
    """show one player's injury reports"""
    return injuries.build_injury_history(
        home.warehouse.read(FACT_PLAYER_INJURY), args.player_id, args.season
    ).orderBy("report_no")


def _team_log(home: Home, args: argparse.Namespace) -> DataFrame:
    """show one team's games"""
    return teams.build_stat_log(
        home.warehouse.read(FACT_TEAM_GAME), args.team_id
    ).orderBy("game_no")


def _schedule(home: Home, args: argparse.Namespace) -> DataFrame:
    """show the games of a season, a date range or both"""
    games = home.warehouse.read(DIM_GAME)
    named_teams = home.warehouse.read(DIM_TEAM)
    return lookups.find_games(
        games, named_teams, args.season, args.first, args.last
    ).orderBy("game_date", "game_id")


def _query(home: Home, args: argparse.Namespace) -> DataFrame:
    """run a ready-made query on a data folder"""
    return catalog.discover_queries()[args.name](
        home.spark, args.data, **{name: _parse_value(text) for name, text in args.set}
    )


def _unused(home: Home, args: argparse.Namespace) -> None:
    """list the folders of former versions, which may be removed while no job runs"""
    live_jobs = [f"{home.root}/live/{job}" for job in STREAMS]
    tables = [
        *(home.raw.table(feed) for feed in LANDERS),
        *(home.curated.table(each.dataset) for each in CURATION_SPECS),
        *(home.warehouse.table(spec) for spec in ALL_TABLES),
        *(
            Table(home.spark, f"{job}/{name}")
            for job in live_jobs
            for name in Folder(home.spark, job).names()
        ),
        *(
            consolidation.get_displaced_rows_table(home.warehouse, spec)
            for spec in consolidation.PLAYER_TABLES
        ),
        consolidation.get_id_mapping_table(home.warehouse),
        home.quarantine,
        home.refreshed,
    ]
    for table in tables:
        for folder in table.unused_folders():
            print(folder)


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_value(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--home",
        default=".",
        help="folder of the raw zone, the curated zone and the warehouse",
    )
    shared.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="Spark setting",
    )
    shared.add_argument(
        "--out",
        help="write the result to this new Parquet folder instead of showing it",
    )
    shared.add_argument(
        "--rows", type=int, default=100, help="the number of result rows to show"
    )
    parser = argparse.ArgumentParser(prog="yardbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, **options) -> Callable:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=[shared], **options
        )
        sub.set_defaults(run=run)
        return sub.add_argument

    pairs = {"type": _pair, "action": "append", "default": []}

    argument = command(_land)
    argument("feed", choices=LANDERS)
    argument("source", help="the delivered file or folder")
    argument("--seasons", type=int, nargs="+", required=True)
    argument("--format", default="parquet", choices=["parquet", "orc", "csv", "json"])
    argument(
        "--rename",
        metavar="THEIRS=OURS",
        help="a provider's name for a column",
        **pairs,
    )

    command(_transform)("--season", type=int, default=CURRENT_SEASON)

    argument = command(_create)
    argument("--reset", action="store_true", help="empty the tables that exist")
    argument(
        "--take-over",
        metavar="DATA",
        help="fill an empty warehouse from the stored_* datasets of this folder",
    )

    argument = command(_load)
    argument("--season", type=int, default=CURRENT_SEASON)
    argument("--skip-injuries", action="store_true")
    argument(
        "--legacy",
        action="store_true",
        help="reproduce the former loader's four defects",
    )

    argument = command(_backfill)
    argument("data")
    argument("--seasons", type=int, nargs="+")

    command(_enrich)("data")
    command(_correct)("lines", help="Parquet with the scorers' lines")
    command(_repair)
    command(_score)(
        "--weight",
        metavar="MEASURE=POINTS",
        help="a departure from the standard scoring",
        **pairs,
    )
    command(_consolidate)
    command(_cluster)(
        "--files",
        type=int,
        default=64,
        help="the number of files to aim for in each table",
    )
    command(_refresh)

    argument = command(_export)
    argument("--mode", default="replace", choices=SAVE_MODES)
    names = {
        "choices": [spec.name for spec in ALL_TABLES],
        "default": [spec.name for spec in STAGING_TABLES],
    }
    argument(
        "--tables",
        nargs="+",
        metavar="TABLE",
        help="by default the three staging tables",
        **names,
    )

    argument = command(_stream)
    argument("job", choices=STREAMS)
    argument("data")
    argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '30 seconds'; else stop when caught up",
    )
    argument("--files-per-batch", type=int)

    command(_leaders)("--top", type=int, default=10)
    command(_game_log)("player_id")
    command(_box_score)("game_id")

    argument = command(_between)
    argument("first", type=int)
    argument("last", type=int)

    argument = command(_find)
    argument("--last-name")
    argument("--position")
    argument("--active", type=int, choices=[0, 1])

    argument = command(_injuries)
    argument("player_id")
    argument("--season", type=int)

    command(_team_log)("team_id", type=int)

    argument = command(_schedule)
    argument("--season", type=int)
    argument("--first", type=date.fromisoformat, metavar="YYYY-MM-DD")
    argument("--last", type=date.fromisoformat, metavar="YYYY-MM-DD")

    listing = "\n".join(
        f"{name:30} {inspect.getdoc(query)}"
        for name, query in catalog.discover_queries().items()
    )
    argument = command(
        _query, epilog=listing, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    argument("name", choices=catalog.discover_queries(), metavar="NAME")
    argument("data")
    argument(
        "--set",
        metavar="PARAMETER=VALUE",
        help="a parameter of the query, as JSON or plain text",
        **pairs,
    )

    command(_unused)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("yardbook").setLevel(logging.INFO)
    try:
        result = args.run(
            Home(spark or build_session(settings=dict(args.conf)), args.home), args
        )
        if result is not None and args.out:
            result.write.parquet(args.out)
        elif result is not None:
            result.show(args.rows, truncate=False)
    except Exception as error:
        status = get_exit_code(error)
        log.error("%s", error, exc_info=status == 1)
        return status
    return 0
