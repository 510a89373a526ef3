"""Sort-based exact deduplication of document texts.

Spark samples partition boundaries and range-partitions the normalized texts. Its external sort makes
equal texts adjacent, and each is compared in full with its neighbor. Equality never relies on a hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, crc32, sha2, substring

from yardbook.llm.documents import (
    doc_id,
    filter_kept_documents,
    collapse_whitespace,
    text_hash,
    sanitize_text,
)
from yardbook.scratch import materialize

# The range partition key is a prefix of this many bytes, a checksum and an ID, so it stays small for long texts.
# To avoid skew, the checksum spreads texts that share a prefix, and the ID spreads duplicates of one text.
SPLITTER_BYTES = 64

_RESULT_COLUMNS = [
    "doc_id",
    "keep_id",
    "group_size",
    "kept",
    "text_sha256",
    "text_hash",
]
_RUNS_SCHEMA = (
    "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string, text_hash long, "
    "border_run long, border_content binary"
)


def find_duplicates(docs_df: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per document: `doc_id`, `keep_id` (the smallest ID in its group), `group_size`,
    `kept`, `text_sha256` (hash of the group's normalized text) and `text_hash` (hash of its original text).

    Null and empty texts are equal, and null IDs sort last. Every row is counted, and exactly one per
    group is kept even if its ID is duplicated. Other columns are ignored; empty input returns no rows.
    """
    content = collapse_whitespace(sanitize_text()).cast("binary")
    keyed_df = docs_df.select(
        doc_id(), text_hash().alias("text_hash"), content.alias("content")
    ).withColumns(
        {"lead": substring("content", 1, SPLITTER_BYTES), "checksum": crc32("content")}
    )
    id_order = asc_nulls_last("doc_id")
    sorted_df = (
        keyed_df.repartitionByRange("lead", "checksum", id_order)
        .sortWithinPartitions("lead", "checksum", "content", id_order, "text_hash")
        .select(
            "doc_id",
            "text_hash",
            "checksum",
            sha2("content", 256).alias("text_sha256"),
            "content",
        )
    )
    return _merge_boundary_runs(
        materialize(sorted_df.mapInArrow(_label_duplicate_runs, _RUNS_SCHEMA))
    )


def drop_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return the row that `find_duplicates` keeps from each group, with all its columns unchanged."""
    return filter_kept_documents(docs_df, find_duplicates(docs_df))


def _label_duplicate_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label runs of equal texts in a sorted partition, holding one batch in memory regardless of run length.

    Runs with a batch's first or last checksum may continue in an adjacent batch or partition. Each such
    boundary run gets an ID that is stable across the partition's batches, and its first row retains the text.
    """
    last_content = None
    last_run_id = TaskContext.get().partitionId() << 36
    for batch in batches:
        content = batch["content"]
        checksums = batch["checksum"].to_numpy()
        content_changed = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.append(content[0].as_py() != last_content, content_changed)
        run_ids = last_run_id + np.cumsum(is_run_start)
        run_starts = np.searchsorted(run_ids, run_ids, "left")
        run_ends = np.searchsorted(run_ids, run_ids, "right")
        is_interior = (checksums != checksums[0]) & (checksums != checksums[-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "keep_id": batch["doc_id"].take(run_starts),
                "group_size": run_ends - run_starts,
                "kept": is_run_start,
                "text_sha256": batch["text_sha256"],
                "text_hash": batch["text_hash"],
                "border_run": pa.array(run_ids, mask=is_interior),
                "border_content": content.take(
                    pa.array(np.arange(len(batch)), mask=is_interior | ~is_run_start)
                ),
            }
        )
        last_content = content[-1].as_py()
        last_run_id = int(run_ids[-1])


def _merge_boundary_runs(runs_df: DataFrame) -> DataFrame:
    """Count the rows of each boundary run and merge runs with equal text. A text has at most one run per partition."""
    boundary_df = runs_df.filter(col("border_run").isNotNull())
    run_starts_df = boundary_df.filter("kept").join(
        boundary_df.groupBy("border_run").count(), "border_run"
    )
    text_window = Window.partitionBy("border_content")
    merged_df = run_starts_df.select(
        "border_run",
        F.min("doc_id").over(text_window).alias("keep_id"),
        F.sum("count").over(text_window).alias("group_size"),
        (col("border_run") == F.min("border_run").over(text_window)).alias(
            "is_first_run"
        ),
    )
    resolved_df = boundary_df.drop("keep_id", "group_size").join(
        merged_df, "border_run"
    )
    resolved_df = resolved_df.withColumn("kept", col("kept") & col("is_first_run"))
    return (
        runs_df.filter(col("border_run").isNull())
        .select(_RESULT_COLUMNS)
        .unionByName(resolved_df.select(_RESULT_COLUMNS))
    )
