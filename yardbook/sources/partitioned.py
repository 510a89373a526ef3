"""Partitioned Parquet writes that avoid sorting the rows first."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 32

_CONFIG_LOCK = Lock()
_running_writes: Counter[SparkSession] = Counter()


@contextmanager
def a_file_per_subfolder(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent writers, so each task keeps one file open per output partition.

    By default Spark opens one file at a time, so it buffers and sorts all of a task's rows. With concurrent
    writers, a task sorts its remaining rows only after reaching the limit. An explicitly set limit is preserved.
    Contexts may overlap across threads; the last one to exit restores the session's configuration.
    """
    with _CONFIG_LOCK:
        manages_setting = (
            spark in _running_writes or spark.conf.get(OPEN_FILES_SETTING, None) is None
        )
        if manages_setting:
            spark.conf.set(OPEN_FILES_SETTING, str(MAX_OPEN_FILES))
            _running_writes[spark] += 1
    try:
        yield
    finally:
        if manages_setting:
            with _CONFIG_LOCK:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(OPEN_FILES_SETTING)
