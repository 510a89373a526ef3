"""Readers for provider feed files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)
from pyspark.sql.types import StringType, StructField, StructType

from yardbook.errors import MissingInputError
from yardbook.scratch import materialize
from yardbook.sources.files import Folder
from yardbook.sources.schemas import FEED_SCHEMAS, SEASON_COLUMNS

# In text formats, timestamps without an offset are parsed as UTC, and a schema mismatch fails the read.
_STRICT_TEXT_OPTIONS = {"encoding": "UTF-8", "timeZone": "UTC", "mode": "FAILFAST"}

TEXT_FORMAT_OPTIONS = {
    "json": _STRICT_TEXT_OPTIONS,
    # RFC 4180 with header validation: quotes are escaped by doubling and fields may span lines. The null
    # sentinel matches no real value, so an unquoted empty field is null and a quoted one is an empty string.
    "csv": {
        **_STRICT_TEXT_OPTIONS,
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "\0null\0",
    },
}


def read_files(
    spark: SparkSession,
    path: str | list[str],
    file_format: str = "parquet",
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read files or directories, raising MissingInputError if the input is missing."""
    try:
        return spark.read.load(
            path, format=file_format, schema=schema, **(options or {})
        )
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(f"no {file_format} files at {path}") from error
        raise


def read_feed(
    spark: SparkSession,
    feed: str,
    path: str,
    file_format: str = "parquet",
    column_mapping: Mapping[str, str] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a delivery of plays, rosters or injuries using the feed's canonical column names.

    `column_mapping` maps provider column names to canonical names. Types are never inferred: Parquet and
    ORC embed a schema, and CSV and JSON columns use the feed's declared types. In every format the result
    contains only the columns present in the files; undeclared CSV and JSON columns are read as strings.
    Rosters without a `row_id` are numbered by file name and row position, since merges depend on source order.
    """
    column_mapping = dict(column_mapping or {})
    options = {**TEXT_FORMAT_OPTIONS.get(file_format, {}), **(options or {})}
    schema = None
    if file_format in TEXT_FORMAT_OPTIONS:
        source_names = {
            canonical: source for source, canonical in column_mapping.items()
        }
        types = {
            source_names.get(field.name, field.name): field.dataType
            for field in StructType.fromDDL(FEED_SCHEMAS[feed])
        }
        columns = read_files(spark, path, file_format, options=options).columns or types
        if file_format == "json":
            columns = [name for name in types if name in columns] + [
                name for name in columns if name not in types
            ]
        schema = StructType(
            [StructField(name, types.get(name, StringType())) for name in columns]
        )
    df = read_files(spark, path, file_format, schema, options).withColumnsRenamed(
        column_mapping
    )
    return (
        _with_row_id(df, file_format)
        if feed == "rosters" and "row_id" not in df.columns
        else df
    )


def _with_row_id(df: DataFrame, file_format: str) -> DataFrame:
    """Add each row's position across all input files as `row_id`. `df` must come directly from a file scan.

    Parquet provides a row index per file; other formats use increasing IDs within each file block.
    Only one offset row per block is sorted and broadcast, so the input rows are not shuffled.
    """
    block_keys = ["_file", "_block"]
    file_cols = {"_file": col("_metadata.file_path")}
    if file_format == "parquet":
        indexed_df = df.withColumns(
            {**file_cols, "_block": lit(0), "_count": col("_metadata.row_index")}
        )
    else:
        index_cols = {
            "_block": col("_metadata.file_block_start"),
            "_count": monotonically_increasing_id(),
        }
        # Materialize because a second scan could split the files differently and generate different IDs.
        indexed_df = materialize(df.withColumns({**file_cols, **index_cols}))
    decoded_path = url_decode(replace("_file", lit("+"), lit("%2B")))
    cumulative_count = F.sum(count("*")).over(Window.orderBy(decoded_path, "_block"))
    offsets_df = indexed_df.groupBy(*block_keys).agg(
        (cumulative_count - F.max("_count") - 1).alias("_shift")
    )
    row_id = (col("_count") + col("_shift")).alias("row_id")
    return (
        indexed_df.join(broadcast(offsets_df), block_keys)
        .select(row_id, "*")
        .drop(*block_keys, "_count", "_shift")
    )


def collect_seasons(df: DataFrame, feed: str) -> set[int]:
    """Collect the distinct non-null values of the feed's season column."""
    return {
        season
        for (season,) in df.select(SEASON_COLUMNS[feed]).dropna().distinct().collect()
    }


class DataFolder:
    """A directory that stores each dataset as `<name>.parquet`, either a single file or a directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def has(self, name: str) -> bool:
        return Folder(self.spark, self.root).has(f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return read_files(self.spark, self.path(name))

    def read_season(self, feed: str, season: int) -> DataFrame:
        """Read a feed filtered to one season."""
        return self.read(feed).filter(col(SEASON_COLUMNS[feed]) == season)

    def stream(self, feed: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a feed as a stream that processes each file once. Its directory must exist, but may be empty."""
        if not self.has(feed):
            raise MissingInputError(f"no parquet files at {self.path(feed)}")
        reader = self.spark.readStream.schema(FEED_SCHEMAS[feed])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.root}/{{{feed}}}.parquet")


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named dataset from a data directory."""
    return DataFolder(spark, data_dir).read(name)
