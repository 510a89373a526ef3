"""Skew-tolerant running aggregates over each key's ordered rows.

A window partitioned by player sends all rows for the feed's placeholder player to one task. To avoid
this, hot keys are range-partitioned into consecutive slices. Each slice is aggregated independently
and combined with one-row summaries of the preceding slices. Other keys use a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    last,
    lead,
    lit,
    reverse,
    spark_partition_id,
    struct,
    when,
)

from yardbook.functions import as_column
from yardbook.operators.skew import find_hot_keys, lookup_join
from yardbook.scratch import materialize
from yardbook.session import n_tasks


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how to compute a running aggregate within a slice and merge it across slices."""

    within: Callable[[WindowSpec], Column]
    """Computes the partial aggregate within the row's own slice."""

    summary: Callable[[WindowSpec], Column]
    """Computes the summary passed to later slices, evaluated at the slice's last row."""

    carried: Callable[[Column, WindowSpec], Column]
    """Merges the summaries of all preceding slices into a prefix aggregate."""

    combined: Callable[[Column, Column], Column]
    """Combines the prefix aggregate and the partial aggregate into the final value."""


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def total(value: Column | str) -> RunningAggregate:
    """Compute the cumulative sum of a non-null value, including the current row."""

    def running_sum(window: WindowSpec) -> Column:
        return F.sum(value).over(_cumulative_frame(window))

    return RunningAggregate(
        within=running_sum,
        summary=running_sum,
        carried=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combined=lambda prefix, partial: coalesce(prefix, lit(0)) + partial,
    )


def position() -> RunningAggregate:
    """Compute the 1-based row number."""
    return total(lit(1))


def max_before(value: Column | str) -> RunningAggregate:
    """Compute the maximum value over the preceding rows, or null for the first row."""
    return RunningAggregate(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda window: F.max(value).over(_cumulative_frame(window)),
        carried=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combined=greatest,
    )


def max_total_before(value: Column | str) -> RunningAggregate:
    """Compute the maximum running `total` over the preceding rows, or null for the first row."""
    running_sum = total(value).within

    def summarize_slice(window: WindowSpec) -> Column:
        return struct(
            running_sum(window).alias("total"),
            F.max(running_sum(window)).over(_cumulative_frame(window)).alias("peak"),
        )

    def merge_summaries(summary: Column, window: WindowSpec) -> Column:
        offset = coalesce(
            F.sum(summary["total"]).over(_preceding_frame(window)), lit(0)
        )
        return struct(
            offset.alias("total"),
            F.max(offset + summary["peak"])
            .over(_preceding_frame(window))
            .alias("peak"),
        )

    return RunningAggregate(
        within=lambda window: F.max(running_sum(window)).over(_preceding_frame(window)),
        summary=summarize_slice,
        carried=merge_summaries,
        combined=lambda prefix, partial: greatest(
            prefix["peak"], prefix["total"] + partial
        ),
    )


def previous_values(value: Column | str, n_rows: int) -> RunningAggregate:
    """Collect the values of up to `n_rows` immediately preceding rows, oldest first and including nulls."""
    wrapped_value = array(as_column(value))

    def collect_recent(arrays: Column, window: WindowSpec, frame_end: int) -> Column:
        return flatten(
            collect_list(arrays).over(
                window.rowsBetween(frame_end - n_rows + 1, frame_end)
            )
        )

    return RunningAggregate(
        within=lambda window: collect_recent(wrapped_value, window, -1),
        summary=lambda window: collect_recent(wrapped_value, window, 0),
        carried=lambda summary, window: collect_recent(summary, window, -1),
        combined=lambda prefix, partial: reverse(
            F.slice(reverse(concat(prefix, partial)), 1, n_rows)
        ),
    )


def last_non_null(value: Column | str) -> RunningAggregate:
    """Forward-fill with the last non-null value up to and including the current row."""

    def forward_fill(window: WindowSpec) -> Column:
        return last(value, ignorenulls=True).over(_cumulative_frame(window))

    return RunningAggregate(
        within=forward_fill,
        summary=forward_fill,
        carried=lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combined=lambda prefix, partial: coalesce(partial, prefix),
    )


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    weigh_by: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per key in the given order, which should break any ties that affect the result.

    Hot keys are detected in `df`, or in `weigh_by` if provided: a cheaper input with the same key
    columns and similar row counts per key.
    """
    window = Window.partitionBy(*key).orderBy(*order)
    window_columns = {name: agg.within(window) for name, agg in aggregates.items()}
    is_hot = find_hot_keys(df if weigh_by is None else weigh_by, key)
    if is_hot is None:
        return df.withColumns(window_columns)
    if weigh_by is not None:
        df = materialize(df)
    return (
        df.filter(~is_hot)
        .withColumns(window_columns)
        .unionByName(_aggregate_in_slices(df.filter(is_hot), key, order, aggregates))
    )


def _aggregate_in_slices(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    slice_window = Window.partitionBy(*key, "_slice").orderBy(*order)
    summaries = struct(
        *(agg.summary(slice_window).alias(name) for name, agg in aggregates.items())
    )
    # Range boundaries are sampled, so materialize the slices to keep both downstream branches consistent.
    sliced = materialize(
        df.repartitionByRange(n_tasks(df.sparkSession), *key, *order)
        .withColumn("_slice", spark_partition_id())
        .select(
            "*",
            *(agg.within(slice_window).alias(name) for name, agg in aggregates.items()),
            when(lead("_slice").over(slice_window).isNull(), summaries).alias(
                "_summary"
            ),
        )
    )

    cross_slice_window = Window.partitionBy(*key).orderBy("_slice")
    prefix_columns = (
        agg.carried(col("_summary")[name], cross_slice_window).alias(name)
        for name, agg in aggregates.items()
    )
    # One row per slice and key, so the size is bounded by the number of tasks plus the number of hot keys.
    prefixes = sliced.filter(col("_summary").isNotNull()).select(
        *key, "_slice", struct(*prefix_columns).alias("_carried")
    )

    final_columns = (
        agg.combined(col("_carried")[name], col(name)).alias(name)
        for name, agg in aggregates.items()
    )
    return lookup_join(sliced, broadcast(prefixes), [*key, "_slice"]).select(
        *df.columns, *final_columns
    )
