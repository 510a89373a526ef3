"""Column expressions and DataFrame transformations shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode_outer,
    lit,
    make_valid_utf8,
    regexp_replace,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

MAX_DOC_ID = 2**63 - 1

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"


def doc_id() -> Column:
    """Return `doc_id` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def doc_id_sort_key() -> Column:
    """Return a sort key that orders documents by ID, with nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_hash() -> Column:
    """Hash the text to distinguish different documents that share an ID."""
    return xxhash64(col("text").cast("string"))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def get_temp_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of `df`."""
    prefix = "_"
    while any(column.startswith(prefix) for column in df.columns):
        prefix += "_"
    return [prefix + name for name in names]


def with_computed_columns(
    df: DataFrame, compute: Callable[..., Iterable[tuple]], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns defined by `schema`. `compute` takes one Arrow array per input and yields one tuple per row.

    Only the inputs are serialized to Python, so the other columns may have any name and type.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    @arrow_udf(struct_type)
    def compute_udf(*arrays: pa.Array) -> pa.Array:
        return pa.array(compute(*arrays), arrow_type, size=len(arrays[0]))

    # The explode blocks predicate pushdown on the new columns, which would otherwise evaluate the UDF again.
    (result_col,) = get_temp_column_names(df, "computed")
    result_df = df.withColumn(result_col, explode_outer(array(compute_udf(*inputs))))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in struct_type.names}
    ).drop(result_col)


def filter_kept_documents(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one row of `docs_df` for each `doc_id` and `text_hash` that `decisions_df` marks as `kept`.

    Rows with the same ID and text count as one document, and an arbitrary one of them is returned.
    """
    id_col, hash_col, row_num_col = get_temp_column_names(
        docs_df, "rank", "variant", "copy"
    )
    kept_keys_df = decisions_df.where("kept").select(
        doc_id_sort_key().alias(id_col), col("text_hash").alias(hash_col)
    )
    keyed_df = docs_df.withColumns({id_col: doc_id_sort_key(), hash_col: text_hash()})
    ranked_df = keyed_df.withColumn(
        row_num_col,
        row_number().over(Window.partitionBy(id_col, hash_col).orderBy(id_col)),
    )
    return (
        ranked_df.where(col(row_num_col) == 1)
        .join(kept_keys_df, [id_col, hash_col], "left_semi")
        .drop(id_col, hash_col, row_num_col)
    )
