"""Test that partitioned writes stream rows through a task instead of buffering and sorting them."""

from __future__ import annotations

import time
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.support import create_arrow_table, bag, settings
from yardbook.quality.plays import split_plays
from yardbook.sources import schemas
from yardbook.sources.partitioned import OPEN_FILES_SETTING, a_file_per_subfolder
from yardbook.sources.table import Table

N_COPIES = 10_000


@pytest.fixture
def plain(spark):
    """Yield the session with Spark's default of one open output file at a time."""
    with settings(spark, {OPEN_FILES_SETTING: 0}):
        spark.conf.unset(OPEN_FILES_SETTING)
        yield spark


def create_file_counting_feed(spark, output_dir: Path, plays: list[dict]) -> DataFrame:
    """Return interleaved copies of the plays, then a row whose `play_no` counts the output files opened so far."""
    table = create_arrow_table(schemas.PLAYS_SCHEMA, plays * (N_COPIES // 10))
    n_files = len(plays)
    sentinels = [
        create_arrow_table(schemas.PLAYS_SCHEMA, [{**plays[0], "play_no": i}])
        for i in range(n_files + 1)
    ]

    def generate_batches(_):
        yield from table.to_batches() * 10
        deadline = time.monotonic() + 30
        while (
            n_opened := len(list(output_dir.rglob("part-*.parquet")))
        ) < n_files and time.monotonic() < deadline:
            time.sleep(0.1)
        yield from sentinels[n_opened].to_batches()

    return spark.range(1, numPartitions=1).mapInArrow(
        generate_batches, schemas.PLAYS_SCHEMA
    )


def test_overlapping_writes_keep_concurrent_writers_and_restore_session_config(plain):
    with ExitStack() as stack:
        with a_file_per_subfolder(plain):
            stack.enter_context(a_file_per_subfolder(plain))
        assert int(plain.conf.get(OPEN_FILES_SETTING)) > 1
    assert plain.conf.get(OPEN_FILES_SETTING, None) is None
    with settings(plain, {OPEN_FILES_SETTING: 3}), a_file_per_subfolder(plain):
        assert plain.conf.get(OPEN_FILES_SETTING) == "3"


def test_plays_are_quarantined_while_feed_is_read(plain, tmp_path):
    feed_df = create_file_counting_feed(
        plain, tmp_path, [{"game_id": "G"}, {"game_id": None}]
    )
    valid_df, quarantined_df = split_plays(feed_df, Table(plain, str(tmp_path)))
    assert bag(valid_df, "play_no") == {(None,): N_COPIES, (2,): 1}
    assert bag(quarantined_df, "reasons") == {("no_game",): N_COPIES}
