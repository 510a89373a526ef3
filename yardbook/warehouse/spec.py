"""Table keys, defaults and size constraints. Parquet enforces none of them, so writers apply them from these specs."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, lit, substring, when
from pyspark.sql.types import StructType

from yardbook.errors import BatchRejectedError
from yardbook.functions.dates import to_utc
from yardbook.functions.numbers import INTEGER_RANGES, clamp
from yardbook.operators.columns import add_missing_columns

CREATED_AT = "created_at"
UPDATED_AT = "updated_at"

_YEAR, _NO_YEAR = "(19|20)[0-9]{2}", "other"


@dataclass(frozen=True)
class Field:
    """A column definition with its Spark type, maximum length in characters and default value."""

    name: str
    type: str
    max_length: int | None = None
    default: int | None = None

    @property
    def is_limited(self) -> bool:
        return self.max_length is not None or (
            self.type in INTEGER_RANGES and self.type != "bigint"
        )

    def exceeded_by(self, value: Column) -> Column:
        """Return whether the value exceeds this field's maximum length or integer range. Requires `is_limited`."""
        if self.max_length is None:
            return ~value.between(*INTEGER_RANGES[self.type])
        return length(value) > self.max_length

    def squeeze(self, value: Column) -> Column:
        """Truncate a string, or round a number half away from zero and clamp it, to fit. Requires `is_limited`."""
        if self.max_length is None:
            return clamp(F.round(value), self.type)
        return substring(value, 1, self.max_length)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition. If `filed_by_season` is set, the table is partitioned by the year in its game ids."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    filed_by_season: bool = False

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def schema(self) -> StructType:
        return StructType.fromDDL(
            ", ".join(f"{field.name} {field.type}" for field in self.fields)
        )

    def constraints(self) -> dict[str, object]:
        """Return the constraint metadata stored with the table for its readers."""
        return {
            "key": list(self.key),
            "defaults": {
                field.name: field.default
                for field in self.fields
                if field.default is not None
            },
            "max_lengths": {
                field.name: field.max_length
                for field in self.fields
                if field.max_length
            },
        }

    def part(self) -> Column | None:
        return season_partition_expr() if self.filed_by_season else None

    def insert_values(self, now: datetime) -> dict[str, Column]:
        """Return the values for columns omitted from an insert: field defaults, and the load time for audit columns."""
        defaults = {
            field.name: lit(field.default).cast(field.type)
            for field in self.fields
            if field.default is not None
        }
        return defaults | {
            name: lit(to_utc(now))
            for name in (CREATED_AT, UPDATED_AT)
            if name in self.columns
        }

    def as_new_rows(self, df: DataFrame, now: datetime) -> DataFrame:
        """Conform `df` to the table schema, filling missing columns with their insert defaults or null."""
        defaults = {name: lit(None) for name in self.columns} | self.insert_values(now)
        return self.typed(add_missing_columns(df, defaults))

    def typed(self, df: DataFrame) -> DataFrame:
        """Select the table's columns present in `df`, in schema order and cast to their declared types."""
        return df.select(
            *(col(field.name).cast(field.type) for field in self._among(df.columns))
        )

    def violations(self, columns: Iterable[str]) -> dict[str, Column]:
        """Map each size-constrained column in `columns` to a condition that is true when its limit is exceeded."""
        return {
            field.name: field.exceeded_by(col(field.name))
            for field in self._among(columns)
            if field.is_limited
        }

    def check(self, df: DataFrame) -> None:
        """Raise BatchRejectedError, with violation counts per column, if any value exceeds its limit."""
        violations = self.violations(df.columns)
        counts = df.agg(
            *(count_if(condition).alias(name) for name, condition in violations.items())
        ).first()
        if violation_counts := {
            name: count for name, count in counts.asDict().items() if count
        }:
            raise BatchRejectedError(self.name, violation_counts)

    def squeeze(self, df: DataFrame) -> DataFrame:
        """Truncate or clamp values to their column limits instead of rejecting them."""
        limited_fields = (
            field for field in self._among(df.columns) if field.is_limited
        )
        return self.typed(
            df.withColumns(
                {field.name: field.squeeze(col(field.name)) for field in limited_fields}
            )
        )

    def _among(self, columns: Iterable[str]) -> list[Field]:
        column_names = set(columns)
        return [field for field in self.fields if field.name in column_names]


def season_partition_expr() -> Column:
    """Return the partition expression for a game's rows: the year prefix of its id, or 'other'.

    It depends only on the key, so rows never change partition and a load rewrites only the partitions it touches.
    Only 1900 to 2099 count as years, so malformed ids cannot inflate the partition count.
    """
    year = substring("game_id", 1, 4)
    return when(year.rlike(_YEAR), year).otherwise(_NO_YEAR)


def get_game_partition(game_id: str) -> str:
    """Return the partition value for one game id, matching `season_partition_expr`."""
    return game_id[:4] if re.match(_YEAR, game_id) else _NO_YEAR
