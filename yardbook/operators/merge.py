"""Single-shuffle upsert for Parquet tables, which have no native MERGE."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from yardbook.operators.rows import union_by_name

ACTION_COLUMN = "merge_action"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    on_insert: Mapping[str, Column] | None = None,
    keep_if_null: Collection[str] = (),
) -> DataFrame:
    """Upsert `source_df` into `target_df` on `keys`.

    Keys must be non-null. Source rows with the same key are deduplicated by keeping the greatest
    row in struct ordering.

    Source columns overwrite those of a matched row. Nulls overwrite too, except in columns listed in
    `keep_if_null`. Columns missing from the source are preserved on update; on insert they take their
    value from `on_insert`, or null. The added `merge_action` column records the action for each row.

    The data is range-partitioned by key rather than hash-partitioned. If the result is written without
    repartitioning, each file covers a narrow key range, which enables file skipping on key lookups.
    """
    on_insert = on_insert or {}
    old, new = col("_old"), col("_new")

    def merge_column(name: str) -> Column:
        if name in keys:
            return col(name)
        if name in source_df.columns and name in keep_if_null:
            return coalesce(new[name], old[name])
        if name in source_df.columns:
            return when(new.isNull(), old[name]).otherwise(new[name])
        if name in on_insert:
            return when(old.isNull(), on_insert[name]).otherwise(old[name])
        return old[name]

    def nest_value_columns(df: DataFrame, struct_col: str) -> DataFrame:
        return df.select(
            *keys,
            struct(*(column for column in df.columns if column not in keys)).alias(
                struct_col
            ),
        )

    combined_df = (
        union_by_name(
            [
                nest_value_columns(target_df, "_old"),
                nest_value_columns(source_df, "_new"),
            ]
        )
        .repartitionByRange(*keys)
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in ("_old", "_new")))
    )
    action = when(new.isNull(), KEPT).when(old.isNull(), INSERTED).otherwise(UPDATED)
    return combined_df.select(
        *(merge_column(name).alias(name) for name in target_df.columns),
        action.alias(ACTION_COLUMN),
    )
