"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DATASETS = (
    "plays",
    "rosters",
    "injuries",
    "games",
    "teams",
    "stat_lines",
    "stored_players",
    "stored_player_games",
    "stored_injuries",
    "stored_run_state",
)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def create_arrow_table(
    schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples in schema order, or from mappings whose missing columns default to null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema=to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple] = ()
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def with_read_counter(rows: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that increments each time a row is read."""
    read_counter = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read_counter.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), read_counter


def collect_as_dicts(rows: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return rows.toArrow().to_pylist()


def bag(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return the rows, or the selected columns of a DataFrame, as a multiset of tuples."""
    if isinstance(rows, DataFrame):
        rows = (
            tuple(row.values())
            for row in collect_as_dicts(rows.select(*columns) if columns else rows)
        )
    return Counter(rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each dataset present in the directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in DATASETS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(expected.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.cast(expected.schema).sort_by(
        sort_keys
    ), expected.sort_by(sort_keys)
    for name in expected.column_names:
        if name in float_columns:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"the nulls of {name} differ"
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (actual_row, expected_row)
                for actual_row, expected_row in row_pairs
                if actual_row[name] != expected_row[name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, expected {expected_row}"
            )


def get_executed_plan(rows: DataFrame, final: bool = True) -> str:
    """Run the query and return its final adaptive physical plan, or return the initial plan if `final` is False."""
    if final:
        rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]
