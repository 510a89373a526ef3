"""Warehouse storage layer. Writes have two phases: a draft writes the data files, and publishing commits them."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, count_if, lit

from yardbook.errors import StorageError, TableExistsError
from yardbook.operators.merge import ACTION_COLUMN, INSERTED, UPDATED, upsert
from yardbook.operators.rows import union_by_name
from yardbook.session import run_concurrently
from yardbook.sources.table import Table, TableVersion
from yardbook.warehouse.spec import UPDATED_AT, TableSpec, get_game_partition
from yardbook.warehouse.tables import ALL_TABLES

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableChange:
    """A table's next version, written but possibly not yet published, with its insert and update counts."""

    table: TableSpec
    version: TableVersion
    n_inserted: int
    n_updated: int = 0


class Warehouse:
    """Manages the star schema tables, each stored in its own directory under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.root}/{spec.name}")

    def create(
        self, reset: bool = False, specs: Iterable[TableSpec] = ALL_TABLES
    ) -> Warehouse:
        """Create any missing tables. Existing tables are truncated only if `reset` is true."""

        def create_table(spec: TableSpec) -> None:
            if reset or not self.table(spec).exists():
                self.clear(spec)

        run_concurrently(self.spark, (partial(create_table, spec) for spec in specs))
        return self

    def tables(self) -> list[TableSpec]:
        """Return the specs of all existing tables."""
        return [spec for spec in ALL_TABLES if self.table(spec).exists()]

    def describe(self) -> DataFrame:
        """Return each existing table's name, column count, recorded primary key and row count."""

        def describe_table(spec: TableSpec) -> DataFrame:
            table, version = self._open(spec)
            return table.scan(version.segments, version.schema).select(
                lit(spec.name).alias("table_name"),
                lit(len(version.schema)).alias("n_columns"),
                lit(",".join(version.properties["key"]) or None)
                .cast("string")
                .alias("primary_key"),
                count("*").alias("n_rows"),
            )

        return union_by_name(map(describe_table, self.tables()))

    def row_counts(self, specs: Iterable[TableSpec], **conditions: Column) -> DataFrame:
        """Return `table_name`, `n_rows` and a row count per named condition for each table's current version."""
        count_exprs = [
            count("*").alias("n_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        ]
        return union_by_name(
            self.read(spec).select(lit(spec.name).alias("table_name"), *count_exprs)
            for spec in specs
        )

    def read(self, spec: TableSpec) -> DataFrame:
        table, version = self._open(spec)
        return table.scan(version.segments, version.schema)

    def read_game(self, spec: TableSpec, game_id: str) -> DataFrame:
        """Read the rows for one game, pruning the partitions of other seasons."""
        table, version = self._open(spec)
        pruned_segments = version.segments_outside([get_game_partition(game_id)])
        season_df = table.scan(
            (segment for segment in version.segments if segment not in pruned_segments),
            version.schema,
        )
        return season_df.filter(col("game_id") == game_id)

    def clear(self, spec: TableSpec) -> None:
        """Publish an empty version of the table with its declared schema."""
        table = self.table(spec)
        table.publish(
            table.current().successor(spec.schema(), [], **spec.constraints())
        )

    def adopt(self, spec: TableSpec, path: str) -> None:
        """Register existing Parquet files in place. They must already match the table's schema."""
        self.table(spec).adopt(path, spec.schema(), **spec.constraints())

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`, range-partitioned by its key if any, and return the stored rows."""
        table, _ = self._open(spec)
        return table.replace(
            df.repartitionByRange(*spec.key) if spec.key else df, spec.part(), spec.key
        )

    def stage(self, spec: TableSpec, df: DataFrame, mode: str = "replace") -> DataFrame:
        """Write a batch to a staging table as is, without validating column limits, and return the table.

        If the table already holds a batch, `mode` controls whether to 'replace' it, 'append' to it or 'fail'.
        """
        if mode not in ("replace", "append", "fail"):
            raise ValueError(f"mode must be one of replace, append, fail, not {mode!r}")
        table, current_version = self._open(spec)
        if mode == "replace" or not current_version.segments:
            return table.replace(df)
        if mode == "fail":
            raise TableExistsError(f"{spec.name} already holds a batch")
        new_segments = table.write(df.to(table.read().schema))
        table.publish(
            current_version.successor(
                current_version.schema, [*current_version.segments, *new_segments]
            )
        )
        return table.read()

    def draft_upsert(
        self,
        spec: TableSpec,
        batch_df: DataFrame,
        now: datetime,
        keep_if_null: Collection[str] = (),
    ) -> TableChange:
        """Upsert a batch and return the unpublished change.

        The batch may have a subset of the table's columns, but must have one row per key and respect
        the column limits. For tables partitioned by season, only the seasons in the batch are read and rewritten.
        """
        table, current_version = self._open(spec)
        unchanged_segments = []
        if any(segment.part for segment in current_version.segments):
            (seasons,) = batch_df.select(collect_set(spec.part())).first()
            unchanged_segments = current_version.segments_outside(seasons)
        target_df = table.scan(
            (
                segment
                for segment in current_version.segments
                if segment not in unchanged_segments
            ),
            current_version.schema,
        )

        insert_values = spec.insert_values(now)
        if UPDATED_AT in insert_values:
            batch_df = batch_df.withColumn(UPDATED_AT, insert_values[UPDATED_AT])
        observation = Observation()
        merged_df = upsert(
            target_df, spec.typed(batch_df), spec.key, insert_values, keep_if_null
        ).observe(
            observation,
            *(
                count_if(col(ACTION_COLUMN) == action).alias(action)
                for action in (INSERTED, UPDATED)
            ),
        )
        new_segments = table.write(merged_df.drop(ACTION_COLUMN), spec.part(), spec.key)
        next_version = current_version.successor(
            current_version.schema, [*unchanged_segments, *new_segments]
        )
        return TableChange(
            spec, next_version, observation.get[INSERTED], observation.get[UPDATED]
        )

    def draft_append(
        self, spec: TableSpec, df: DataFrame, now: datetime
    ) -> TableChange:
        """Append rows without rewriting existing data and return the unpublished change."""
        table, current_version = self._open(spec)
        observation = Observation()
        new_rows_df = spec.as_new_rows(df, now).observe(
            observation, count("*").alias(INSERTED)
        )
        next_version = current_version.successor(
            current_version.schema,
            [*current_version.segments, *table.write(new_rows_df, spec.part())],
        )
        return TableChange(spec, next_version, observation.get[INSERTED])

    def publish(self, change: TableChange) -> TableChange:
        """Atomically commit a drafted change, making it visible to readers."""
        self.table(change.table).publish(change.version)
        log.info(
            "%s: %d rows inserted, %d updated",
            change.table.name,
            change.n_inserted,
            change.n_updated,
        )
        return change

    def _open(self, spec: TableSpec) -> tuple[Table, TableVersion]:
        table = self.table(spec)
        version = table.current()
        if not version.number:
            raise StorageError(
                f"{self.root} has no table {spec.name}; create the warehouse first"
            )
        return table, version
