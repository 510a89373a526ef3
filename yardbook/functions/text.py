"""Helpers for string columns containing names, labels and delimited lists."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    col,
    collate,
    concat,
    concat_ws,
    lit,
    lower,
    split,
    trim,
    when,
)

from yardbook.functions import as_column

UNKNOWN_POSITION = "UNK"


def full_name(
    first_name: Column | str = "first_name", last_name: Column | str = "last_name"
) -> Column:
    """Join the first and last name with a space, returning null if either is null."""
    return concat(first_name, lit(" "), last_name)


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a manually entered label for comparison."""
    return lower(trim(text))


def equals_ignore_case_and_accents(text: Column | str, target: str) -> Column:
    """Check whether the entire string equals `target`, ignoring case and accents."""
    return collate(as_column(text), "UNICODE_CI_AI") == target


def parse_lineup(lineup: Column | str = "offense_players") -> Column:
    """Split a `;`-separated lineup into player ids, dropping empty strings and keeping duplicates."""
    return array_remove(split(lineup, ";"), "")


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if there are none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def differing_fields(left: str, right: str, fields: Iterable[str]) -> Column:
    """Return the comma-separated names of fields that differ between two struct columns, using null-safe equality."""
    return true_condition_names(
        {name: ~col(left)[name].eqNullSafe(col(right)[name]) for name in fields}
    )


def nulls_last_sort_keys(*columns: Column | str) -> list[Column]:
    """Build struct fields that make `min` order by the columns with nulls last instead of the default nulls first."""
    return [
        sort_key
        for column in map(as_column, columns)
        for sort_key in (column.isNull(), column)
    ]
