"""Validate, rename and cast input columns to match an expected schema. None of these operations shuffle."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnan, lit, rint, when

from yardbook.errors import MissingColumnsError
from yardbook.functions.numbers import (
    INTEGER_RANGES,
    finite_or_null,
    parse_number,
    to_bigint_or_zero,
)

log = logging.getLogger(__name__)


def absent_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    existing_cols = set(df.columns)
    return [name for name in columns if name not in existing_cols]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `MissingColumnsError` listing all required columns that are missing, if any."""
    if missing_cols := absent_columns(df, columns):
        raise MissingColumnsError(missing_cols)


def select_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns, raising an error if any are missing."""
    require_columns(df, columns)
    return df.select(*columns)


def select_available(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order, skipping missing ones with a warning. Raise an error if none exist."""
    missing_cols = absent_columns(df, columns)
    if len(missing_cols) == len(columns):
        raise MissingColumnsError(missing_cols)
    if missing_cols:
        log.warning("going on without these columns: %s", ", ".join(missing_cols))
    return df.select(*(name for name in columns if name not in missing_cols))


def add_missing_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add each column in `defaults` that is missing from `df`."""
    return df.withColumns(
        {name: defaults[name] for name in absent_columns(df, defaults)}
    )


def resolve_aliases(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename aliased columns to their canonical names. Raise `ValueError` if both names are present."""
    for alias, name in aliases.items():
        if alias in df.columns and name in df.columns:
            raise ValueError(
                f"the input has both {alias} and {name}, which are the same measure"
            )
    return df.withColumnsRenamed(dict(aliases))


def downcast_doubles(df: DataFrame) -> DataFrame:
    """Cast all double columns to 32-bit floats, rounding to the nearest value."""
    return df.withColumns(
        {
            name: df[f"`{name}`"].cast("float")
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def cast_keys_to_string(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cast key columns to strings, avoiding scientific notation for whole numbers. Null and NaN keys become null."""
    dtypes = dict(df.dtypes)

    def cast_key(key: str) -> Column:
        key_string = col(key).cast("string")
        if dtypes[key] not in ("float", "double"):
            return key_string
        decimal_string = when(
            rint(key) == col(key), col(key).try_cast("decimal(38,1)").cast("string")
        )
        return when(~isnan(key), coalesce(decimal_string, key_string))

    return df.withColumns({key: cast_key(key) for key in keys})


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. Unlike `dropna`, these filters are pushed down to the Parquet scan."""
    for key in keys:
        df = df.filter(col(key).isNotNull())
    return df


def coerce_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Coerce columns of any type to finite doubles. Invalid values become null and no rows are dropped."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: (
                parse_number(name) if dtypes[name] == "string" else finite_or_null(name)
            )
            for name in columns
        }
    )


def coerce_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Coerce columns of any type to bigint. Fractions are truncated; nulls and invalid values become 0."""
    dtypes = dict(df.dtypes)
    non_integer_cols = [name for name in columns if dtypes[name] not in INTEGER_RANGES]
    return coerce_doubles(df, non_integer_cols).withColumns(
        {
            name: (
                to_bigint_or_zero(name)
                if name in non_integer_cols
                else coalesce(name, lit(0)).cast("bigint")
            )
            for name in columns
        }
    )
