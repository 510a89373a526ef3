"""A merge-on-read table for micro-batch upserts without full rewrites."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from yardbook.operators.skew import lookup_join
from yardbook.sources.table import Segment, Table

MAX_SEGMENTS = 16
_UPDATE_SEQUENCE_COLUMN = "_update_no"


class LiveTable:
    """A table of rows grouped by `key`. An update replaces all rows for the keys it contains.

    Updates are appended as segments, and readers filter out superseded rows. On reaching `max_segments`,
    recent segments are compacted. A large old segment is included only once the newer segments together
    match its size, which keeps write amplification low however long the stream runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_segments: int = MAX_SEGMENTS,
    ):
        self.key = list(key)
        self._table = Table(spark, path)
        self._max_segments = max_segments

    def create(self, template_df: DataFrame) -> LiveTable:
        """Create an empty table with the schema of `template_df` if the table does not exist."""
        self._table.create(
            template_df.withColumn(_UPDATE_SEQUENCE_COLUMN, lit(0)).schema, sizes=[]
        )
        return self

    def read(self) -> DataFrame:
        """Read the current rows for all keys."""
        version = self._table.current()
        return self._current_rows(version.segments, version.schema).drop(
            _UPDATE_SEQUENCE_COLUMN
        )

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows for the keys in `keys_df`, skipping files outside their range."""
        version = self._table.current()
        if not version.segments:
            return self.read()
        min_key, max_key = keys_df.select(
            F.min(self.key[0]), F.max(self.key[0])
        ).first()
        distinct_keys_df = keys_df.select(*self.key).distinct()

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return lookup_join(
                df.filter(col(self.key[0]).between(min_key, max_key)),
                distinct_keys_df,
                self.key,
                "left_semi",
            )

        return self._current_rows(
            version.segments, version.schema, filter_by_keys
        ).drop(_UPDATE_SEQUENCE_COLUMN)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is already committed, as when it is replayed after a restart."""
        return self._table.current().properties.get("batch_id", -1) >= batch_id

    def update(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, replacing all rows for its keys, and record the batch ID in the same commit."""
        self._fold_if_due()
        version = self._table.current()
        new_segments, row_count = self._write(
            df.withColumn(_UPDATE_SEQUENCE_COLUMN, lit(version.number))
        )
        segments = [*version.segments, *new_segments]
        sizes = [*version.properties["sizes"], row_count]
        self._table.publish(
            version.successor(version.schema, segments, sizes=sizes, batch_id=batch_id)
        )

    def last_update(self) -> DataFrame:
        """Read the rows written by the latest update."""
        version = self._table.current()
        return self._table.scan(version.segments[-1:], version.schema).drop(
            _UPDATE_SEQUENCE_COLUMN
        )

    def _current_rows(
        self,
        segments: Sequence[Segment],
        schema: StructType,
        filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        df = filter_rows(self._table.scan(segments, schema))
        if len(segments) < 2:
            return df
        updates_df = filter_rows(self._table.scan(segments[1:], schema))
        latest_sequence_df = updates_df.groupBy(*self.key).agg(
            F.max(_UPDATE_SEQUENCE_COLUMN).alias("_latest")
        )
        is_current = col(_UPDATE_SEQUENCE_COLUMN) >= coalesce("_latest", lit(0))
        return (
            lookup_join(df, latest_sequence_df, self.key)
            .filter(is_current)
            .drop("_latest")
        )

    def _fold_if_due(self) -> None:
        version = self._table.current()
        sizes = version.properties["sizes"]
        if len(sizes) < self._max_segments:
            return
        candidate_starts = (
            i
            for i, row_count in enumerate(sizes[:-1])
            if row_count <= sum(sizes[i + 1 :])
        )
        compaction_start = next(candidate_starts, len(sizes) - 2)
        compacted_df = self._current_rows(
            version.segments[compaction_start:], version.schema
        )
        # Sort by key so lookups can skip files, then by the other columns to spread a hot key across files.
        new_segments, row_count = self._write(
            compacted_df.sort(*self.key, *compacted_df.drop(*self.key).columns)
        )
        segments, sizes = [*version.segments[:compaction_start], *new_segments], [
            *sizes[:compaction_start],
            row_count,
        ]
        self._table.publish(version.successor(version.schema, segments, sizes=sizes))

    def _write(self, df: DataFrame) -> tuple[list[Segment], int]:
        observation = Observation()
        return (
            self._table.write(df.observe(observation, count("*").alias("n"))),
            observation.get["n"],
        )
