"""The raw zone: batch-delivered seasons and plays ingested from the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright, when
from pyspark.sql.types import StructType

from yardbook.operators.rows import union_by_name
from yardbook.sources.appends import AppendFolder, range_bucket
from yardbook.sources.files import Folder
from yardbook.sources.schemas import PLAYS_SCHEMA
from yardbook.sources.seasons import SeasonStore

# Streamed plays are partitioned into ranges of about a million consecutive `feed_id` values.
RANGE_BITS = 20


def streamed_plays_folder(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> AppendFolder:
    """Return the streamed plays dataset, partitioned by season and then by `feed_id` range."""
    season = when(
        col("season").between(1900, 2099), col("season").cast("string")
    ).otherwise("unknown")
    partition_cols = {
        "filed_under": season,
        "id_range": range_bucket(shiftright("feed_id", RANGE_BITS)),
    }
    return AppendFolder(
        spark,
        path,
        schema or StructType.fromDDL(PLAYS_SCHEMA),
        ["feed_id"],
        partition_cols,
    )


class RawZone(SeasonStore):
    """A season store that combines each season's latest delivery of plays with streamed plays missing from it."""

    @property
    def stream_path(self) -> str:
        """The landing path for plays from the live feed."""
        return f"{self.root}/plays/streamed"

    def seasons(self, name: str) -> list[int]:
        return sorted({*super().seasons(name), *self._streamed_seasons(name)})

    def read_season(self, name: str, season: int) -> DataFrame:
        if season not in self._streamed_seasons(name):
            return super().read_season(name, season)
        streamed_df = streamed_plays_folder(self.spark, self.stream_path).read_parts(
            [(season,)]
        )
        if season not in self.locations(name):
            return streamed_df
        delivered_df = super().read_season(name, season)
        if "feed_id" in delivered_df.columns:
            streamed_df = streamed_df.join(delivered_df, "feed_id", "left_anti")
        return union_by_name([delivered_df, streamed_df])

    def _streamed_seasons(self, name: str) -> list[int]:
        dir_names = (
            Folder(self.spark, self.stream_path).names() if name == "plays" else []
        )
        return [
            int(season)
            for dir_name in dir_names
            if (season := dir_name.partition("=")[2]).isdigit()
        ]
