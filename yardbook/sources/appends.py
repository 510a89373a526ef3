"""Idempotent appends to plain partitioned Parquet, deduplicated by key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    collect_set,
    count,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from yardbook.operators.rows import (
    find_duplicate_keys,
    last_per_key,
    split_duplicate_candidates,
)
from yardbook.session import create_empty_df
from yardbook.sources.feeds import read_files
from yardbook.sources.files import Folder
from yardbook.sources.partitioned import a_file_per_subfolder

# Range indexes are taken modulo this value, so outliers cannot create an unbounded number of partitions.
N_RANGES = 4096

# A batch is rebalanced by partition only if its files would otherwise average fewer rows than this.
MIN_ROWS_PER_FILE = 20_000

# Tasks commit their files directly to the destination. Otherwise, output from a failed job's completed
# tasks would be invisible to the retry's deduplication, and then be committed along with the retry.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def range_bucket(range_index: Column) -> Column:
    return pmod(range_index, lit(N_RANGES))


@dataclass(frozen=True)
class _BatchLayout:
    """A batch's target partitions, row count and estimated file count if written without a shuffle."""

    parts: list[tuple]
    n_rows: int
    n_files: int
    marks: DataFrame | None = None


@dataclass(frozen=True)
class AppendFolder:
    """An append-only dataset, unique by `key` and partitioned by the named expressions in `partitions`.

    Duplicates must have the same partition values. No separate state is kept: a batch is deduplicated
    against only its target partitions, so a retry after a crash appends just the missing rows.
    Supports one writer at a time.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partitions: Mapping[str, Column]

    def read(self) -> DataFrame:
        return self._scan(self._subfolders())

    def read_parts(self, partition_values: Iterable[Sequence]) -> DataFrame:
        """Read the given partitions without listing any other partition directory."""
        partition_dirs = {
            "/".join(f"{name}={value}" for name, value in zip(self.partitions, values))
            for values in partition_values
        }
        return self._scan(
            filter(Folder(self.spark, self.path).has, sorted(partition_dirs))
        )

    def append(self, df: DataFrame) -> list[tuple]:
        """Append rows with new keys, and return the distinct partition values of all input rows.

        Only candidate duplicates are shuffled for deduplication. The other rows are written without
        a shuffle, unless that would produce small files.
        """
        layout = self._inspect(df) if self._subfolders() else self._inspect_first(df)
        if not layout.parts:
            return []

        partition_cols = dict(self.partitions)
        existing_df = self.read_parts(layout.parts)
        unique_df, candidates_df = split_duplicate_candidates(
            df, self.key, existing_df, marks=layout.marks
        )
        # Duplicates are dropped before the shuffle, so a heavily duplicated row does not cause skew.
        deduped_df = last_per_key(candidates_df, self.key, self.key).join(
            existing_df, list(self.key), "left_anti"
        )
        unique_df = unique_df.withColumns(partition_cols)
        deduped_df = deduped_df.withColumns(partition_cols)
        if layout.n_rows < MIN_ROWS_PER_FILE * layout.n_files:
            output_df = unique_df.unionByName(deduped_df).hint(
                "rebalance", *partition_cols
            )
        else:
            output_df = unique_df.unionByName(
                deduped_df.hint("rebalance", *partition_cols)
            )
        with a_file_per_subfolder(output_df.sparkSession):
            output_df.write.options(**_TASK_COMMIT_OPTIONS).parquet(
                self.path, "append", partitionBy=list(partition_cols)
            )
        return layout.parts

    def _inspect(self, df: DataFrame) -> _BatchLayout:
        """Compute the layout in a separate pass, since its partitions determine which existing keys to check."""
        partition_cols = dict(self.partitions)
        rows_per_file_df = (
            df.withColumns({**partition_cols, "_task": spark_partition_id()})
            .groupBy(*partition_cols, "_task")
            .count()
        )
        stats = (
            rows_per_file_df.groupBy(*partition_cols)
            .agg(count("*").alias("n_files"), F.sum("count").alias("n_rows"))
            .collect()
        )
        partition_values = [
            tuple(row[name] for name in partition_cols) for row in stats
        ]
        return _BatchLayout(
            partition_values,
            sum(row.n_rows for row in stats),
            sum(row.n_files for row in stats),
        )

    def _inspect_first(self, df: DataFrame) -> _BatchLayout:
        """Find partitions and duplicate keys in a single pass for an initial load, such as a feed's full backlog."""
        partition = struct(
            *(expr.alias(name) for name, expr in self.partitions.items())
        )
        keys_df = df.select(
            *self.key,
            partition.alias("_part"),
            xxhash64(partition, spark_partition_id()).alias("_file"),
        )
        observation = Observation()
        metric_exprs = (
            collect_set("_part").alias("parts"),
            approx_count_distinct("_file").alias("n_files"),
        )
        duplicate_check = find_duplicate_keys(
            keys_df.observe(observation, *metric_exprs), self.key
        )
        # Spark removes an empty stage from the plan, along with its observation.
        if not duplicate_check.n_rows:
            return _BatchLayout([], 0, 0)
        metrics = observation.get
        return _BatchLayout(
            [tuple(row) for row in metrics["parts"]],
            duplicate_check.n_rows,
            metrics["n_files"],
            duplicate_check.marks,
        )

    def _subfolders(self) -> list[str]:
        return [name for name in Folder(self.spark, self.path).names() if "=" in name]

    def _scan(self, partition_dirs: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in partition_dirs]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return read_files(
            self.spark,
            paths,
            schema=self.schema,
            options={"recursiveFileLookup": "true"},
        )
