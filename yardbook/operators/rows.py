"""Row-level operators for deduplication, set operations and replication."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from yardbook.scratch import materialize
from yardbook.session import n_tasks

COPIES_PER_BLOCK = 10_000
# Maximum size of the duplicate-key Bloom filter in 64-bit words, enough for several million keys.
MARKER_WORDS = 2**20
_SENTINEL_WORD_INDEX = -1


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when sorted by the `order` columns, ascending with nulls first.

    Spark also applies the rank filter before the shuffle, so a hot key shuffles one row per input task.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*map(desc, order)))
    return rows.withColumn("_place", rank).filter(col("_place") == 1).drop("_place")


@dataclass(frozen=True)
class DuplicateKeyStats:
    """Result of a duplicate scan: `n_repeated` of `n_rows` rows have a duplicate key, with up to `most` per key."""

    marks: DataFrame
    n_rows: int
    n_repeated: int
    most: int


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DuplicateKeyStats:
    """Eagerly build the Bloom filter for `split_duplicate_candidates`, with planning statistics from the same pass."""
    duplicate_count = when(col("_word") != _SENTINEL_WORD_INDEX, col("_n_rows"))
    metrics = {
        "n_rows": F.sum("_n_rows"),
        "n_repeated": F.sum(duplicate_count),
        "most": F.max(duplicate_count),
    }
    observation = Observation()
    marks = _marks(rows, key).observe(
        observation,
        *(zeroifnull(metric).alias(name) for name, metric in metrics.items()),
    )
    return DuplicateKeyStats(materialize(marks), **observation.get)


def split_duplicate_candidates(
    rows: DataFrame,
    key: Sequence[str],
    known: DataFrame | None = None,
    *,
    marks: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key is definitely unique and not in `known`, and the rest. Nulls compare equal.

    Only key hashes are shuffled. Each duplicate hash sets three bits in a broadcast Bloom filter of
    bounded size. False positives are returned with the duplicates, so the second DataFrame grows
    as the filter fills up. `rows` is scanned three times, or twice if a precomputed filter is
    passed as `marks`, in which case `known` is ignored.
    """
    if marks is None:
        marks = _marks(rows, key, known)
    word_index, mask = _hash_word_and_mask()
    joined = rows.withColumn("_hash", xxhash64(*key)).join(
        broadcast(marks), word_index == col("_word"), "left"
    )
    is_candidate = coalesce("_marks", lit(0)).bitwiseAND(mask) == mask
    return tuple(
        joined.filter(condition).drop("_hash", *marks.columns)
        for condition in (~is_candidate, is_candidate)
    )


def _marks(
    rows: DataFrame, key: Sequence[str], known: DataFrame | None = None
) -> DataFrame:
    """Build the duplicate-key Bloom filter with row counts per word. Unique keys count under `_SENTINEL_WORD_INDEX`."""
    keys = rows.select(*key)
    if known is not None:
        keys = keys.union(
            known.select(
                *(col(field.name).try_cast(field.dataType) for field in keys.schema)
            )
        )
    word_index, mask = _hash_word_and_mask()
    hash_counts = keys.groupBy(xxhash64(*key).alias("_hash")).count()
    by_word = hash_counts.groupBy(
        when(col("count") > 1, word_index)
        .otherwise(_SENTINEL_WORD_INDEX)
        .alias("_word")
    )
    return by_word.agg(bit_or(mask).alias("_marks"), F.sum("count").alias("_n_rows"))


def _hash_word_and_mask() -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for the `_hash` column."""
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))"
            for offset in (40, 48, 56)
        )
    )
    return pmod("_hash", lit(MARKER_WORDS)), mask


def replicate_rows(rows: DataFrame, times: str) -> DataFrame:
    """Replicate each row by the count in its `times` column, replacing that column with a 1-based `copy_no`.

    Large counts are split into blocks that are repartitioned across the cluster.
    """
    n_copies = col(times)
    single_block = rows.filter(n_copies.between(1, COPIES_PER_BLOCK)).withColumn(
        "_first", lit(1).cast("bigint")
    )
    multi_block = (
        rows.filter(n_copies > COPIES_PER_BLOCK)
        .withColumn(
            "_first",
            explode(sequence(lit(1), n_copies.cast("bigint"), lit(COPIES_PER_BLOCK))),
        )
        .repartition(n_tasks(rows.sparkSession), *rows.columns, "_first")
    )
    block_end = least(col("_first") + (COPIES_PER_BLOCK - 1), n_copies)
    return (
        single_block.unionByName(multi_block)
        .withColumn("copy_no", explode(sequence("_first", block_end)))
        .drop(times, "_first")
    )


def multiset_difference(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return max(b - e, 0) copies of each row that occurs b times in `batch` and e times in `existing`.

    Equivalent to `exceptAll`, but avoids building all copies of a row in one task's memory.
    """
    columns = batch.columns
    signed_counts = batch.withColumn("_n", lit(1)).unionByName(
        existing.select(*columns, lit(-1).alias("_n"))
    )
    return replicate_rows(
        signed_counts.groupBy(*columns).agg(F.sum("_n").alias("_n")), "_n"
    ).drop("copy_no")
