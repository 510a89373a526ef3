"""Helpers for numeric feed data: flags, NaN as a missing value, and manually entered numbers."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, when

from yardbook.functions import as_column

# ASCII digits with optional sign, decimal point and exponent. A plain cast would also accept '1d' and 'inf'.
NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

INTEGER_RANGES = {
    "tinyint": (-(2**7), 2**7 - 1),
    "smallint": (-(2**15), 2**15 - 1),
    "int": (-(2**31), 2**31 - 1),
    "bigint": (-(2**63), 2**63 - 1),
}


def is_set(flag: Column | str) -> Column:
    """Check whether a 0/1 flag is exactly 1. Return false for values such as 2 or NaN, and null for null."""
    return as_column(flag) == 1


def nan_to_null(value: Column | str) -> Column:
    """Cast to double and replace NaN with null so that aggregates skip it."""
    return nanvl(as_column(value).cast("double"), lit(None))


def zero_if_missing(value: Column | str) -> Column:
    """Cast to double and replace null and NaN with 0."""
    return coalesce(nan_to_null(value), lit(0.0))


def add_counts(*columns: Column | str) -> Column:
    """Sum integer columns row-wise as a bigint, treating null as 0."""
    return reduce(
        operator.add,
        (coalesce(as_column(column).cast("bigint"), lit(0)) for column in columns),
    )


def finite_or_null(value: Column | str) -> Column:
    """Cast to double, returning null for NaN, infinity or a failed cast."""
    number = as_column(value).try_cast("double")
    return when(F.abs(number) < math.inf, number)


def parse_number(text: Column | str) -> Column:
    """Parse a string as a finite double, returning null unless it is a plain decimal number."""
    return when(as_column(text).rlike(NUMBER_PATTERN), finite_or_null(text))


def fits_integer_type(number: Column | str, integer_type: str) -> Column:
    """Check whether the number, truncated toward zero, is within the integer type's range."""
    min_value, max_value = INTEGER_RANGES[integer_type]
    number = as_column(number).cast("double")
    return (number - float(min_value) > -1) & (number < float(max_value + 1))


def clamp(number: Column | str, integer_type: str) -> Column:
    """Truncate the number toward zero and clamp it to the integer type's range. Nulls are preserved."""
    min_value, max_value = INTEGER_RANGES[integer_type]
    number = as_column(number)
    clamped = (
        when(number <= min_value, min_value)
        .when(number >= max_value, max_value)
        .otherwise(number.cast("bigint"))
    )
    return clamped.cast(integer_type)


def to_bigint_or_zero(number: Column | str) -> Column:
    """Truncate the number to a bigint, returning 0 if it is null or out of range."""
    return when(
        fits_integer_type(number, "bigint"), as_column(number).cast("bigint")
    ).otherwise(0)
