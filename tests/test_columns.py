"""Tests for scalar functions, type coercion and schema normalization."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tests.support import bag, create_df, utc
from yardbook.errors import MissingColumnsError
from yardbook.functions import dates, numbers, text
from yardbook.operators import columns

INVALID_NUMBERS = (
    "abc",
    "1d",
    "1f",
    "0x10",
    "NaN",
    "inf",
    "1e999",
    "1,024",
    "\uff17",
    "7\n",
    "-",
    "",
    None,
)

# Synthetic cases: (raw string, expected nullable double, expected count).
NUMBER_PARSING_CASES = [
    ("12", 12.0, 12),
    ("12.7", 12.7, 12),
    ("-3.9", -3.9, -3),
    ("1e2", 100.0, 100),
    ("+5", 5.0, 5),
    (".5", 0.5, 0),
    ("7.", 7.0, 7),
    (" 03 ", 3.0, 3),
    ("99999999999", 99999999999.0, 99999999999),
    ("9223372036854775808", 2.0**63, 0),
    ("-9223372036854775808", -(2.0**63), -(2**63)),
    *((invalid_value, None, 0) for invalid_value in INVALID_NUMBERS),
]


def evaluate(spark, data_type: str, values: list, expression) -> list:
    df = create_df(spark, f"no int, x {data_type}", enumerate(values))
    return [row[0] for row in df.orderBy("no").select(expression).collect()]


def test_coercion_parses_numeric_strings_and_defaults_invalid_values(spark):
    raw_df = create_df(
        spark,
        "text string, number string, count string",
        [(raw_value,) * 3 for raw_value, _, _ in NUMBER_PARSING_CASES],
    )
    assert bag(
        columns.coerce_counts(columns.coerce_doubles(raw_df, ["number"]), ["count"])
    ) == bag(NUMBER_PARSING_CASES)


def test_coerce_counts_accepts_numeric_columns(spark):
    df = create_df(
        spark,
        "a double, b bigint",
        [(2.9, 2**62 + 1), (math.nan, None), (math.inf, -4), (1e30, 0)],
    )
    assert bag(columns.coerce_counts(df, ["a", "b"])) == bag(
        [(2, 2**62 + 1), (0, 0), (0, -4), (0, 0)]
    )


def test_integer_range_is_checked_after_truncation(spark):
    values = [2147483647.9, 2147483648.0, -2147483648.9, -2147483649.0, None]
    assert evaluate(spark, "double", values, numbers.fits_integer_type("x", "int")) == [
        True,
        False,
        True,
        False,
        None,
    ]


def test_clamp_preserves_nulls(spark):
    values = [300.0, -200.0, 5.9, None, 1e300]
    assert evaluate(spark, "double", values, numbers.clamp("x", "tinyint")) == [
        127,
        -128,
        5,
        None,
        127,
    ]
    assert (
        evaluate(spark, "double", values, numbers.clamp("x", "bigint"))[-1] == 2**63 - 1
    )


def test_from_date_key_parses_only_valid_eight_digit_dates(spark):
    keys = [20240229, 20230229, 20221341, 20221200, 2024011, 202401011, -2024011, None]
    assert evaluate(spark, "int", keys, dates.from_date_key("x")) == [
        date(2024, 2, 29),
        *[None] * 7,
    ]


def test_to_utc_date_ignores_session_timezone_and_handles_pre_epoch_timestamps(spark):
    timestamps = [
        utc(2024, 1, 1, 23, 59, 59, 999999),
        utc(2024, 1, 2),
        utc(1969, 12, 31, 23),
    ]
    expected = [date(2024, 1, 1), date(2024, 1, 2), date(1969, 12, 31)]
    assert evaluate(spark, "timestamp", timestamps, dates.to_utc_date("x")) == expected


def test_to_utc_timestamp_ntz_converts_offset_to_utc(spark):
    timestamp = datetime(2026, 1, 15, 2, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate(spark, "int", [0], dates.to_utc_timestamp_ntz(timestamp)) == [
        datetime(2026, 1, 15)
    ]


def test_full_name_requires_both_names_and_preserves_whitespace(spark):
    names_df = create_df(
        spark,
        "first_name string, last_name string",
        [("Ada", "Stone "), ("", "Reed"), ("Cy", None)],
    )
    assert bag(names_df.select(text.full_name())) == bag(
        [("Ada Stone ",), (" Reed",), (None,)]
    )


def test_search_ignores_case_and_accents_but_not_spaces_or_punctuation(spark):
    names = ["RENE", "Ren\u00e9", "Rene\u0301", "Rene ", "Re-ne", "Renee", None]
    assert evaluate(
        spark, "string", names, text.equals_ignore_case_and_accents("x", "rene")
    ) == [True] * 3 + [False] * 3 + [None]


def test_parse_lineup_drops_only_empty_elements(spark):
    assert evaluate(
        spark, "string", ["a;;b ;a;", "", None], text.parse_lineup("x")
    ) == [["a", "b ", "a"], [], None]


def test_min_supports_nulls_last_ordering(spark):
    df = create_df(spark, "a string, b string", [(None, "a"), ("z", None), ("z", "y")])
    assert bag(
        df.select(F.min(struct(*text.nulls_last_sort_keys("a", "b"))).alias("m")),
        "m.a",
        "m.b",
    ) == bag([("z", "y")])


def test_cast_keys_to_string_returns_null_for_null_and_nan(spark):
    ids_df = create_df(spark, "a double, b bigint", [(7.0, 7), (math.nan, None)])
    assert bag(columns.cast_keys_to_string(ids_df, ["a", "b"])) == bag(
        [("7.0", "7"), (None, None)]
    )


def test_cast_keys_to_string_avoids_scientific_notation_for_large_ids(spark):
    ids_df = create_df(
        spark,
        "a double, b float",
        [(12345678.0, 12345678.0), (-9007199254740991.0, 0.5)],
    )
    assert bag(columns.cast_keys_to_string(ids_df, ["a", "b"])) == bag(
        [("12345678.0",) * 2, ("-9007199254740991.0", "0.5")]
    )


def test_select_required_reports_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError) as exc_info:
        columns.select_required(create_df(spark, "a int"), ["a", "b", "c"])
    assert exc_info.value.columns == ("b", "c")


def test_select_available_uses_requested_order_and_warns_on_missing_columns(
    spark, caplog
):
    assert columns.select_available(
        create_df(spark, "c int, x int, a int"), ["a", "b", "c"]
    ).columns == ["a", "c"]
    assert caplog.messages == ["going on without these columns: b"]


def test_resolve_aliases_raises_when_alias_and_canonical_column_both_exist(spark):
    with pytest.raises(ValueError, match="both old and new"):
        columns.resolve_aliases(create_df(spark, "old int, new int"), {"old": "new"})


def test_downcasts_only_double_columns(spark):
    downcast_df = columns.downcast_doubles(
        create_df(spark, "`wind.mph` double, id bigint, price decimal(6,2)")
    )
    assert downcast_df.dtypes == [
        ("wind.mph", "float"),
        ("id", "bigint"),
        ("price", "decimal(6,2)"),
    ]
