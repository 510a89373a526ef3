"""SparkSession setup and helpers that depend only on a session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

T = TypeVar("T")

# These settings do not affect results; they speed up jobs and improve file pruning.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("yardbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def n_tasks(spark: SparkSession) -> int:
    """Return the number of tasks to use where adaptive query execution cannot choose it.

    Uses the session's shuffle partition count if explicitly set, otherwise the number of cores.
    On a cluster, which may still be scaling up, that fallback is at least Spark's default partition count.
    """
    if configured_partitions := spark.conf.get(SHUFFLE_PARTITIONS, None):
        return int(configured_partitions)
    sc = spark.sparkContext
    min_partitions = (
        1 if sc.master.startswith("local") else int(spark.conf.get(SHUFFLE_PARTITIONS))
    )
    return max(min_partitions, sc.defaultParallelism)


def run_all_settled(
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[Future[T]]:
    """Run independent jobs concurrently and wait for all; each future holds a result or an exception.

    Concurrency keeps executors busy while another job plans, commits or waits for a straggler task.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently and return their results, or raise the first failure once all finish."""
    return [future.result() for future in run_all_settled(spark, jobs)]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, such as run statuses, without using a Python worker."""
    row_type = f"struct<{schema}>"
    structs = [struct(*map(lit, row)).cast(row_type) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(array(*structs).cast(f"array<{row_type}>"))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)
