"""Start streaming queries and maintain single- or two-level aggregations in tables.

Rows can arrive days late and none may be dropped, so no stream has a watermark. State is therefore
kept on disk: in RocksDB where a built-in operator applies, otherwise in a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from yardbook.session import SHUFFLE_PARTITIONS, create_empty_df, n_tasks
from yardbook.streaming.live_table import LiveTable

Transform = Callable[[DataFrame], DataFrame]

# Stream defaults, which the session config overrides. A checkpoint retains the settings it was created with.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_CONFIG_LOCK = Lock()


@contextmanager
def _temporary_config_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys, so that a stream can copy them on startup."""
    with _CONFIG_LOCK:
        unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
        try:
            for name in unset_keys:
                spark.conf.set(name, settings[name])
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)


@dataclass(frozen=True)
class StreamingJob:
    """A streaming query whose checkpoint and output table are stored under `path`.

    Restarting a job on the same path resumes it without losing or duplicating input.
    """

    spark: SparkSession
    path: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '30 seconds'; by default, process available input and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with _temporary_config_defaults(
            self.spark,
            {**STATE_STORE_CONFIG, SHUFFLE_PARTITIONS: str(n_tasks(self.spark))},
        ):
            return (
                self.writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.path}/checkpoint")
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the output table."""
        self.start().awaitTermination()
        return self.read()


def start_aggregation_job(
    aggregate: DataFrame, key: Sequence[str], path: str
) -> StreamingJob:
    """Build a job that upserts a streaming aggregation into a table by `key`, writing only changed rows."""
    table = LiveTable(aggregate.sparkSession, f"{path}/table", key).create(aggregate)
    writer = aggregate.writeStream.outputMode("update").foreachBatch(table.update)
    return StreamingJob(aggregate.sparkSession, path, writer, table.read)


def start_two_level_aggregation_job(
    stream: DataFrame,
    key: Sequence[str],
    path: str,
    *,
    condense: Transform = lambda batch: batch,
    combine: Transform,
    finish: Transform | None = None,
) -> StreamingJob:
    """Build a job for a two-level aggregation, which Spark cannot stream without a watermark.

    `condense` reduces a micro-batch to intermediate state, and `combine` merges that with the stored
    state for the same keys. `finish`, if given, recomputes the results for those keys, retracting any
    that a late row invalidates. It must return at least one row per key.
    """
    spark = stream.sparkSession
    empty_state = combine(condense(create_empty_df(spark, stream.schema)))
    state_table = LiveTable(
        spark, f"{path}/details" if finish else f"{path}/table", key
    ).create(empty_state)
    result_table = (
        LiveTable(spark, f"{path}/table", key).create(finish(empty_state))
        if finish
        else state_table
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not state_table.has_batch(batch_id):
            state_table.update(
                combine(condense(batch).unionByName(state_table.rows_of(batch))),
                batch_id,
            )
        if not result_table.has_batch(batch_id):
            result_table.update(finish(state_table.last_update()), batch_id)

    return StreamingJob(
        spark, path, stream.writeStream.foreachBatch(process_batch), result_table.read
    )
