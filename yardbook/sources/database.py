"""Staging tables in a relational database, written over JDBC."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from yardbook.errors import StorageError, TableExistsError

SETTING_PREFIX = "spark.yardbook.jdbc."
ROWS_PER_INSERT = 1000
MAX_CONNECTIONS = 16
SAVE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}

# Derby reports a successful database drop by raising an exception with this SQLSTATE.
_DATABASE_DROPPED_SQLSTATE = "08006"


@dataclass(frozen=True)
class Database:
    """A database configured by Spark JDBC options: `url` and, as needed, `user`, `password` and others."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    def write(self, df: DataFrame, table: str, mode: str = "replace") -> None:
        """Write `df` in parallel from the executors. `mode` controls what happens if the table exists."""
        if mode not in SAVE_MODES:
            raise ValueError(
                f"mode must be one of {', '.join(SAVE_MODES)}, not {mode!r}"
            )
        options = {
            "batchsize": ROWS_PER_INSERT,
            "numPartitions": MAX_CONNECTIONS,
            **self.options,
        }
        try:
            df.write.format("jdbc").options(
                **options, dbtable=_validate_table_name(table)
            ).mode(SAVE_MODES[mode]).save()
        except AnalysisException as error:
            if mode == "fail" and "already exists" in str(error):
                raise TableExistsError(f"{table} already exists") from error
            raise StorageError(f"could not write {table}: {error}") from error
        except Py4JJavaError as error:
            raise StorageError(
                f"could not write {table}: {error.java_exception.getMessage()}"
            ) from error

    def read(self, table: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self.options, dbtable=_validate_table_name(table))
            .load()
        )

    def count(self, table: str) -> int:
        """Return the table's row count, pushing the aggregation down to the database."""
        query = f"SELECT COUNT(*) AS n FROM {_validate_table_name(table)}"
        return int(
            self.spark.read.format("jdbc")
            .options(**self.options, query=query)
            .load()
            .first()[0]
        )


def database_from_config(spark: SparkSession) -> Database:
    """Build a Database using the `spark.yardbook.jdbc.*` settings as JDBC options."""
    options = {
        name.removeprefix(SETTING_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTING_PREFIX)
    }
    if "url" not in options:
        raise StorageError(
            f"set {SETTING_PREFIX}url to a database that every executor can reach"
        )
    return Database(spark, options)


@contextmanager
def configured_or_embedded(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database or, for trial runs without one, an in-memory database dropped on exit.

    The fallback is limited to local mode because executors in other processes cannot access it.
    """
    if spark.conf.get(f"{SETTING_PREFIX}url", None) or not re.fullmatch(
        r"local(\[.*\])?", spark.sparkContext.master
    ):
        yield database_from_config(spark)
        return

    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:staging{uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, {"url": url})
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DATABASE_DROPPED_SQLSTATE:
                raise


def _validate_table_name(table: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)?", table):
        raise ValueError(f"{table!r} is not a table name")
    return table
