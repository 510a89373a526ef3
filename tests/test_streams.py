"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    create_arrow_table,
    assert_same_table,
    bag,
    create_df,
    run_sql,
    utc,
)
from yardbook.definitions import load_definition
from yardbook.sources import schemas
from yardbook.sources.appends import AppendFolder
from yardbook.sources.feeds import DataFolder
from yardbook.sources.raw import RANGE_BITS
from yardbook.sources.table import Table
from yardbook.streaming import alerts, players, plays
from yardbook.streaming.live_table import LiveTable

JOBS = {
    "stream_land_plays": (plays.land, ["plays"]),
    "player_game_stats": (plays.player_game_stats, ["plays"]),
    "stream_corrected_team_yards": (plays.corrected_team_yards, ["plays"]),
    "stream_feed_delays": (plays.feed_delays, ["plays"]),
    "stream_game_sessions": (plays.game_sessions, ["plays"]),
    "stream_current_players": (players.current_players, ["rosters"]),
    "stream_injury_status": (players.injury_status, ["injuries"]),
    "stream_ruled_out_alerts": (alerts.ruled_out, ["plays", "injuries"]),
}


class StreamHarness:
    """Write input files one at a time and restart a streaming job to process them."""

    def __init__(self, spark, root: Path, job: str):
        self.root = root
        self.data = DataFolder(spark, str(root))
        self.define, self.feeds = JOBS[job]
        for feed in self.feeds:
            Path(self.data.path(feed)).mkdir()

    def deliver(self, feed: str, rows: pa.Table | list[dict]) -> None:
        feed_dir = Path(self.data.path(feed))
        table = (
            create_arrow_table(schemas.FEED_SCHEMAS[feed], rows)
            if isinstance(rows, list)
            else rows
        )
        pq.write_table(table, feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet")

    def catch_up(self):
        streams = (self.data.stream(feed, files_per_batch=1) for feed in self.feeds)
        return self.define(*streams, str(self.root / "job")).catch_up()


def split_into_random_batches(data_dir: str, feed: str) -> list[pa.Table]:
    table = pq.read_table(f"{data_dir}/{feed}.parquet")
    return [
        table.take(indices)
        for indices in np.array_split(
            np.random.default_rng(6).permutation(table.num_rows), 3
        )
    ]


@pytest.mark.parametrize("job", JOBS)
def test_out_of_order_batches_with_restart_match_reference_sql(
    spark, rough_dir, tmp_path, job
):
    harness = StreamHarness(spark, tmp_path, job)
    batches = {
        feed: split_into_random_batches(rough_dir, feed) for feed in harness.feeds
    }
    for batch_indices in ([0], [1, 2]):
        for feed in harness.feeds:
            for i in batch_indices:
                harness.deliver(feed, batches[feed][i])
        result_df = harness.catch_up()
    assert_same_table(result_df.toArrow(), run_sql(load_definition(job), rough_dir))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("stream_land_plays", "table"),
        ("stream_feed_delays", "table"),
        ("stream_game_sessions", "table"),
        ("stream_corrected_team_yards", "details"),
        ("stream_ruled_out_alerts", "rulings"),
        ("stream_ruled_out_alerts", "mentions"),
        ("stream_ruled_out_alerts", "table"),
    ],
)
def test_batch_replay_is_idempotent_after_post_write_failure(
    spark, rough_dir, tmp_path, monkeypatch, job, table
):
    harness = StreamHarness(spark, tmp_path, job)
    batches = {
        feed: split_into_random_batches(rough_dir, feed) for feed in harness.feeds
    }
    for feed in harness.feeds:
        harness.deliver(feed, batches[feed][0])
    harness.catch_up()
    for feed in harness.feeds:
        harness.deliver(feed, pa.concat_tables(batches[feed][1:]))

    def inject_failure(write):
        def write_then_fail(self, content):
            result = write(self, content)
            if self.path.endswith(table):
                raise RuntimeError("power cut")
            return result

        return write_then_fail

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "publish", inject_failure(Table.publish))
        patch.setattr(AppendFolder, "append", inject_failure(AppendFolder.append))
        harness.catch_up()
    assert_same_table(
        harness.catch_up().toArrow(), run_sql(load_definition(job), rough_dir)
    )


def test_deduplicating_late_redelivery_reads_only_its_id_range_partition(
    spark, tmp_path, monkeypatch
):
    harness = StreamHarness(spark, tmp_path, "stream_land_plays")
    scanned = []
    read_parts = AppendFolder.read_parts
    messages = [{"feed_id": i << RANGE_BITS, "season": 2025} for i in range(21)]
    for message in messages[:20]:
        harness.deliver("plays", [message])
    harness.catch_up()

    def read_parts_spy(self, parts):
        df = read_parts(self, parts)
        scanned.extend(Path(file).parent.name for file in df.inputFiles())
        return df

    monkeypatch.setattr(AppendFolder, "read_parts", read_parts_spy)
    harness.deliver("plays", [messages[2], messages[20]])
    assert harness.catch_up().count() == 21 and scanned == ["id_range=2"]


def test_orphaned_files_from_killed_job_are_not_published_on_retry(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stream_land_plays")
    messages = [{"feed_id": 1, "season": 2025}]
    orphan_dir = (
        tmp_path
        / "job/table/_temporary/0/task_1_0001_m_000000/filed_under=2025/id_range=0"
    )
    orphan_dir.mkdir(parents=True)
    pq.write_table(
        create_arrow_table(schemas.PLAYS_SCHEMA, messages),
        orphan_dir / "part-0.parquet",
    )
    harness.deliver("plays", messages)
    assert harness.catch_up().count() == 1


def test_uses_rocksdb_state_store_and_preserves_session_config(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stream_feed_delays")
    harness.deliver(
        "plays", [{"played_at": utc(2025, 1, 1), "received_at": utc(2025, 1, 2)}]
    )
    original_conf = spark.conf.getAll
    assert bag(harness.catch_up(), "n_late", "max_delay") == bag([(1, 86_400)])
    assert spark.conf.getAll == original_conf
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )


def test_correction_reassigns_play_and_stale_version_is_ignored(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stream_corrected_team_yards")
    steps = [
        (2, 10, [(10, 2.0)]),
        (3, 20, [(20, 3.0)]),
        (1, 10, [(20, 3.0)]),
        (4, None, []),
    ]
    for feed_id, team_id, expected in steps:
        version = {
            "feed_id": feed_id,
            "game_id": "G",
            "play_no": 1,
            "posteam_id": team_id,
            "rushing_yards": feed_id,
        }
        harness.deliver("plays", [version])
        assert bag(harness.catch_up(), "posteam_id", "rushing_yards") == bag(expected)


def test_late_event_merges_sessions_across_gaps_of_exactly_ten_minutes(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stream_game_sessions")
    start, middle, end, after_gap = (
        utc(2025, 1, 1, 12, *parts) for parts in ((0,), (10,), (20,), (30, 0, 1))
    )
    harness.deliver(
        "plays", [{"game_id": "G", "played_at": ts} for ts in (start, end, after_gap)]
    )
    assert harness.catch_up().count() == 3
    harness.deliver("plays", [{"game_id": "G", "played_at": middle}])
    assert bag(harness.catch_up()) == bag(
        [("G", start, end, 3), ("G", after_gap, after_gap, 1)]
    )


def test_alert_window_is_inclusive_when_report_arrives_after_plays(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stream_ruled_out_alerts")
    times = [
        utc(2025, 1, 1, 11, 59, 59),
        utc(2025, 1, 1, 12),
        utc(2025, 1, 7, 12),
        utc(2025, 1, 7, 12, 0, 0, 1),
    ]
    player_ids = {"passer_player_id": "a", "rusher_player_id": "a"}
    harness.deliver(
        "plays",
        [{"feed_id": i, "played_at": ts, **player_ids} for i, ts in enumerate(times)]
        * 2,
    )
    assert harness.catch_up().count() == 0
    harness.deliver(
        "injuries",
        [
            {"player_id": "a", "reported_at": times[1], "status": s}
            for s in (" OUT", "out")
        ],
    )
    assert bag(harness.catch_up(), "feed_id") == bag([(1,), (2,)])


def test_live_table_compacts_small_updates_without_rewriting_base_segment(
    spark, tmp_path
):
    schema = "key int, value int"
    path = str(tmp_path / "live")
    live_table = LiveTable(spark, path, ["key"], max_segments=3).create(
        create_df(spark, schema)
    )
    expected, base_folders = {}, []
    for batch_id, keys in enumerate(
        [range(8), [1], [1, 1], [2], range(4, 14), [1], [2]]
    ):
        rows = [(key, 10 * batch_id + i) for i, key in enumerate(keys)]
        live_table.update(create_df(spark, schema, rows), batch_id)
        expected |= {key: [row for row in rows if row[0] == key] for key in keys}
        assert bag(live_table.read()) == bag(
            row for key_rows in expected.values() for row in key_rows
        )
        segments = Table(spark, path).current().segments
        assert len(segments) <= 3
        base_folders.append(segments[0].folder)
    assert [folder == base_folders[0] for folder in base_folders] == [True] * 5 + [
        False
    ] * 2
