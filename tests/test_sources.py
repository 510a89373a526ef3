"""Tests for published tables, season datasets, feed files, databases and scratch directories."""

from __future__ import annotations

import json
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import csv, orc
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import (
    create_arrow_table,
    bag,
    get_executed_plan,
    create_df,
    collect_as_dicts,
    settings,
    utc,
)
from yardbook import scratch
from yardbook.errors import MissingInputError, StorageError, TableExistsError
from yardbook.operators.rosters import player_dimension
from yardbook.plans.steps import scan_optional
from yardbook.sources.database import (
    SETTING_PREFIX,
    database_from_config,
    configured_or_embedded,
)
from yardbook.sources.feeds import DataFolder, read_feed, read_files
from yardbook.sources.table import Table
from yardbook.warehouse.tables import DIM_PLAYER
from yardbook.warehouse.workspace import create_seeded_warehouse


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))


def test_table_can_be_replaced_by_query_on_itself(spark, table):
    original_df = table.replace(spark.range(3))
    table.replace(table.read().select((col("id") + 10).alias("id")))
    assert bag(table.read()) == bag([(10,), (11,), (12,)])
    assert bag(original_df) == bag([(0,), (1,), (2,)])


def test_failed_write_preserves_existing_rows(spark, table):
    table.replace(spark.range(3))
    failing_expr = when(col("id") < 90, col("id")).otherwise(
        raise_error("disk on fire")
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(spark.range(99).select(failing_expr.alias("id")))
    assert Table(spark, table.path).read().count() == 3


def test_written_rows_are_not_visible_until_published(spark, table):
    df = spark.range(3)
    pending_version = table.current().successor(df.schema, table.write(df))
    with pytest.raises(MissingInputError):
        table.read()
    table.publish(pending_version)
    assert table.read().count() == 3


def test_publish_fails_on_concurrent_write_conflict(spark, table):
    df = spark.range(3)
    pending_version = table.current().successor(df.schema, table.write(df))
    Table(spark, table.path).replace(spark.range(5))
    with pytest.raises(StorageError, match="another writer"):
        table.publish(pending_version)
    assert table.read().count() == 5


def test_missing_path_raises_missing_input_error(spark, tmp_path):
    for path in (tmp_path / "nowhere", tmp_path):
        with pytest.raises(MissingInputError):
            read_files(spark, str(path))
    with pytest.raises(MissingInputError):
        DataFolder(spark, str(tmp_path)).stream("plays")
    with pytest.raises(MissingInputError):
        create_seeded_warehouse(spark, str(tmp_path)).read(DIM_PLAYER)


CSV_HEADER = "athlete,season,week,injury_type,status,practice_status,team_id,reported_at,load_season"


def test_csv_read_preserves_special_characters(spark, tmp_path):
    # Synthetic injury reports covering the characters that CSV parsing tends to drop.
    values = ["a,b", 'say "when"', '"', '""', "back\\slash\\", '\\"']
    values += ["two\nlines", "two\r\nlines", " padded ", "膝", "", "null"]
    quoted = ['"' + value.replace('"', '""') + '"' for value in values]
    lines = [
        f"#7,2024,03,{field},,{field},,2024-11-05T16:45:00.000001Z,2024"
        for field in quoted
    ]
    (tmp_path / "reports.csv").write_bytes("\n".join([CSV_HEADER, *lines]).encode())
    df = read_feed(spark, "injuries", str(tmp_path), "csv", {"athlete": "player_id"})
    reported_at = utc(2024, 11, 5, 16, 45, 0, 1)
    assert df.columns[0] == "player_id"
    assert bag(df) == bag(
        ("#7", "2024", "03", value, None, value, None, reported_at, 2024)
        for value in values
    )


def test_csv_column_types_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "reports.csv").write_text("team_id,remark,week,athlete\n07,08,09,a\n")
    df = read_feed(spark, "injuries", str(tmp_path), "csv", {"athlete": "player_id"})
    assert collect_as_dicts(df) == [
        {"team_id": 7, "remark": "08", "week": "09", "player_id": "a"}
    ]


@pytest.mark.parametrize(
    ("second_file", "complaint"),
    [
        ("team_id,week\n1,2\n", "header does not conform"),
        ("week,team_id\n1,none\n", "MALFORMED_RECORD"),
    ],
)
def test_csv_read_fails_on_header_or_type_mismatch(
    spark, tmp_path, second_file, complaint
):
    (tmp_path / "1.csv").write_text("week,team_id\n1,2\n")
    (tmp_path / "2.csv").write_text(second_file)
    with pytest.raises(Exception, match=complaint):
        read_feed(spark, "injuries", str(tmp_path), "csv").collect()


def test_json_is_read_with_declared_types(spark, tmp_path):
    (tmp_path / "reports.json").write_text(
        '{"week": "03", "athlete": "a", "load_season": 2024}\n'
    )
    df = read_feed(spark, "injuries", str(tmp_path), "json", {"athlete": "player_id"})
    assert collect_as_dicts(df) == [
        {"player_id": "a", "week": "03", "load_season": 2024}
    ]
    assert dict(df.dtypes)["load_season"] == "int"


def test_rosters_without_row_id_preserve_file_order(spark, tmp_path):
    schema = "player_id string, first_name string, last_name string, position string, birth_date date"
    for name, positions in (
        ("1", ["WR"] * 9 + ["TE", "RB"]),
        ("2", ["FB", "WR"] * 500),
    ):
        arrow_table = create_arrow_table(
            schema, [{"player_id": "a", "position": position} for position in positions]
        )
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
    players_df = player_dimension(read_feed(spark, "rosters", str(tmp_path)))
    assert [row["position"] for row in players_df.orderBy("row_id").collect()] == [
        "WR",
        "TE",
        "RB",
        "FB",
    ]


def write_json_lines(rows: pa.Table, path: str) -> None:
    Path(path).write_text(
        "\n".join(json.dumps(row, default=str) for row in rows.to_pylist())
    )


WRITERS = {
    "csv": csv.write_csv,
    "json": write_json_lines,
    "orc": lambda rows, path: orc.write_table(rows, path, batch_size=50, stripe_size=1),
    "parquet": lambda rows, path: pq.write_table(rows, path, row_group_size=50),
}


@pytest.mark.parametrize("file_format", WRITERS)
def test_roster_row_ids_are_assigned_without_shuffle(spark, tmp_path, file_format):
    WRITERS[file_format](pa.table({"player_id": ["a", "b"]}), str(tmp_path / "entries"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_executed_plan(
            read_feed(spark, "rosters", str(tmp_path), file_format)
        )
    plan_above_scan = plan[: re.search(r"FileScan .*player_id", plan).start()]
    assert "Exchange" not in plan_above_scan


def test_parquet_roster_row_ids_are_assigned_without_copying_data(spark, tmp_path):
    pq.write_table(pa.table({"player_id": ["a", "b"]}), tmp_path / "entries")
    assert read_feed(spark, "rosters", str(tmp_path)).inputFiles() == [
        (tmp_path / "entries").as_uri()
    ]


@pytest.mark.parametrize("file_format", WRITERS)
def test_null_and_duplicate_rows_keep_row_ids_across_filters_and_file_splits(
    spark, tmp_path, file_format
):
    records_by_file = {
        "a b": [("a", 2024), (None, 2025), ("a", 2024)] * 200,
        "a!": [("", None), (None, None)],
        "a%20": [],
        "a+b": [("a", 2025), ("b", 2024)] * 100,
    }
    for name, records in records_by_file.items():
        WRITERS[file_format](
            create_arrow_table("player_id string, season int", records),
            str(tmp_path / name),
        )
    rosters_df = read_feed(spark, "rosters", str(tmp_path), file_format).select(
        "row_id", "player_id", "season"
    )
    expected = [
        (i, *row)
        for i, row in enumerate(
            row for records in records_by_file.values() for row in records
        )
    ]
    assert bag(rosters_df) == bag(expected)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        assert bag(rosters_df.filter("season = 2025")) == bag(
            row for row in expected if row[2] == 2025
        )


def test_missing_optional_input_is_skipped_and_missing_required_input_raises(
    spark, tmp_path
):
    pq.write_table(pa.table({"feed_id": [1, 2]}), tmp_path / "plays.parquet")
    assert bag(scan_optional(spark, str(tmp_path), ["plays"], ["injuries"])) == bag(
        [("plays", 2), ("injuries", None)]
    )
    with pytest.raises(MissingInputError, match="rosters"):
        scan_optional(spark, str(tmp_path))


def test_database_write_respects_mode_and_does_not_truncate_values(spark):
    records = [("a", "é" * 40_000), ("b", None), ("c", "")]
    df = create_df(spark, "id string, note string", records)
    with configured_or_embedded(spark) as embedded, settings(
        spark, {f"{SETTING_PREFIX}url": embedded.options["url"]}
    ):
        database = database_from_config(spark)
        database.write(df, "notes", "fail")
        database.write(df, "notes", "append")
        with pytest.raises(TableExistsError):
            database.write(df, "notes", "fail")
        with pytest.raises(StorageError):
            database.write(df.withColumn("extra", lit(1)), "notes", "append")
        assert bag(database.read("notes")) == bag(records * 2)
        database.write(df.limit(1), "notes", "replace")
        assert database.count("notes") == 1


def test_export_requires_configured_database(spark):
    with pytest.raises(StorageError, match="jdbc.url"):
        database_from_config(spark)


def test_materialize_writes_to_shared_folder(spark):
    shared_uri = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING)).as_uri()
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(shared_uri) for file in files)


def test_cluster_without_shared_folder_does_not_fall_back_to_local_storage():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.shared_root(SimpleNamespace(sparkContext=context, conf={}))
