"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old data before the new data is committed, and is not
possible while the old data is being read. Instead, each write goes to a new directory, and a small
versioned manifest lists the table's directories. Writing the manifest publishes the change, so readers
still see the previous version if a job fails before then. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from yardbook.errors import MissingInputError, StorageError
from yardbook.session import create_empty_df
from yardbook.sources.feeds import read_files
from yardbook.sources.files import Folder
from yardbook.sources.partitioned import a_file_per_subfolder

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "filed_under"


@dataclass(frozen=True)
class Segment:
    """A directory of Parquet files for one table partition. If `part` is None, it may span any partitions."""

    folder: str
    part: str | None = None


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table's schema, segments and properties. Version 0 means the table does not exist yet."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    segments: tuple[Segment, ...] = ()
    properties: Mapping[str, object] = field(default_factory=dict)

    def successor(
        self, schema: StructType, segments: Iterable[Segment], **properties
    ) -> TableVersion:
        """Build the next version without publishing it. Properties are inherited unless overridden."""
        return TableVersion(
            self.number + 1, schema, tuple(segments), {**self.properties, **properties}
        )

    def segments_outside(self, partitions: Collection[str]) -> list[Segment]:
        """Return the segments known to contain no rows from the given partitions."""
        return [
            segment
            for segment in self.segments
            if segment.part is not None and segment.part not in partitions
        ]


class Table:
    """A versioned table stored at `path`. It never modifies or deletes files it has written."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._versions = Folder(spark, f"{self.path}/_versions")
        self._last_seen = 0

    def current(self) -> TableVersion:
        """Return the latest published version."""
        version_number = self._last_seen or max(
            (
                int(name.removesuffix(".json"))
                for name in self._versions.names()
                if re.fullmatch(r"\d+\.json", name)
            ),
            default=0,
        )
        while self._versions.has(_version_file_name(version_number + 1)):
            version_number += 1
        self._last_seen = version_number
        if not version_number:
            return TableVersion()
        manifest = json.loads(
            self._versions.read_text(_version_file_name(version_number))
        )
        segments = tuple(Segment(**entry) for entry in manifest["segments"])
        return TableVersion(
            version_number,
            StructType.fromJson(manifest["schema"]),
            segments,
            manifest["properties"],
        )

    def exists(self) -> bool:
        return self.current().number > 0

    def create(self, schema: StructType, **properties) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.publish(TableVersion().successor(schema, [], **properties))

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later changes to the table do not affect the result."""
        version = self.current()
        if not version.number:
            raise MissingInputError(f"no table is published at {self.path}")
        return self.scan(version.segments, version.schema)

    def read_part(self, partition: str) -> DataFrame:
        """Read one partition of the current version."""
        version = self.current()
        return self.scan(
            (segment for segment in version.segments if segment.part == partition),
            version.schema,
        )

    def scan(self, segments: Iterable[Segment], schema: StructType) -> DataFrame:
        """Read the given segments, whether or not they are published."""
        locations = [self.location(segment) for segment in segments]
        return (
            read_files(self.spark, locations, schema=schema)
            if locations
            else create_empty_df(self.spark, schema)
        )

    def location(self, segment: Segment) -> str:
        is_external = ":" in segment.folder
        return segment.folder if is_external else f"{self.path}/{segment.folder}"

    def write(
        self,
        df: DataFrame,
        partition: Column | str | None = None,
        order: Sequence[str] = (),
    ) -> list[Segment]:
        """Write `df` as new segments, which stay invisible to readers until published.

        `partition` is either one partition value for all rows, or an expression that gives each
        row an alphanumeric partition value. Each file is sorted by the columns in `order`.
        """
        data_dir = f"data-{uuid4().hex}"
        path = f"{self.path}/{data_dir}"
        if isinstance(partition, Column):
            df = df.withColumn(_PARTITION_COLUMN, partition)
            order = order and [_PARTITION_COLUMN, *order]
        if order:
            df = df.sortWithinPartitions(*order)
        try:
            if partition is None:
                df.write.parquet(path)
                return [Segment(data_dir)]
            if isinstance(partition, str):
                df.write.parquet(f"{path}/{_PARTITION_COLUMN}={partition}")
            else:
                with nullcontext() if order else a_file_per_subfolder(df.sparkSession):
                    df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
        except Py4JJavaError as error:
            raise StorageError(
                f"could not write to {self.path}: {error.java_exception.getMessage()}"
            ) from error
        partition_dirs = sorted(
            name
            for name in Folder(self.spark, path).names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        )
        return [
            Segment(f"{data_dir}/{name}", name.removeprefix(f"{_PARTITION_COLUMN}="))
            for name in partition_dirs
        ]

    def publish(self, version: TableVersion) -> None:
        """Commit a version, making it visible to readers. Fails if another writer committed that version first."""
        manifest = {
            "segments": [asdict(segment) for segment in version.segments],
            "properties": dict(version.properties),
            "schema": version.schema.jsonValue(),
        }
        try:
            published = self._versions.create_text(
                _version_file_name(version.number), json.dumps(manifest, indent=1)
            )
        except Py4JJavaError as error:
            raise StorageError(
                f"could not publish {self.path}: {error.java_exception.getMessage()}"
            ) from error
        if not published:
            raise StorageError(
                f"another writer has published version {version.number} of {self.path}"
            )

    def replace(
        self,
        df: DataFrame,
        partition: Column | None = None,
        order: Sequence[str] = (),
        **properties,
    ) -> DataFrame:
        """Atomically overwrite the table with `df` and return a DataFrame that reads the written data."""
        version = self.current().successor(
            df.schema, self.write(df, partition, order), **properties
        )
        self.publish(version)
        log.info("replaced the rows of %s", self.path)
        return self.scan(version.segments, version.schema)

    def adopt(self, path: str, schema: StructType, **properties) -> None:
        """Register external Parquet files as the table's entire contents, without copying or modifying them."""
        self.publish(
            self.current().successor(
                schema, [Segment(Folder(self.spark, path).uri())], **properties
            )
        )

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and failed writes, safe to delete once no job is using the table."""
        referenced_dirs = {segment.folder for segment in self.current().segments}
        unused_dirs = []
        for data_dir in Folder(self.spark, self.path).names():
            if not data_dir.startswith("data-") or data_dir in referenced_dirs:
                continue
            partition_dirs = {
                f"{data_dir}/{name}"
                for name in Folder(self.spark, f"{self.path}/{data_dir}").names()
                if "=" in name
            }
            unused_dirs.extend(
                partition_dirs - referenced_dirs
                if partition_dirs & referenced_dirs
                else [data_dir]
            )
        return sorted(f"{self.path}/{data_dir}" for data_dir in unused_dirs)


def _version_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"
