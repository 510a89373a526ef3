"""Parallel reading and writing of a corpus as one compressed stream of token ids.

A folder contains `segments/` and `manifest.json`, which stores the frequency table shared by all
blocks. A segment holds consecutive whole documents: its stream offset, the document ids and lengths,
and the token ids as a `rans` payload. Segments are stored as Parquet rows so that Spark can commit
them on any file system, split them among readers and skip those outside the requested range.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from yardbook.errors import MissingInputError, TableExistsError
from yardbook.llm import rans
from yardbook.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    iter_chunks,
)
from yardbook.llm.documents import doc_id, doc_id_sort_key, sanitize_text
from yardbook.llm.tokens import BroadcastTokenizer
from yardbook.scratch import materialize
from yardbook.session import n_tasks
from yardbook.sources.files import Folder

MANIFEST = "manifest.json"
TOKENS_PER_FILE = 1 << 24
TOKENS_PER_SEGMENT = 1 << 21

_SEGMENT_SCHEMA = (
    "start long, stop long, doc_ids array<long>, doc_tokens array<long>, payload binary"
)


def write_token_files(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    end_id: int,
    path: str,
    file_ids: int = TOKENS_PER_FILE,
    segment_ids: int = TOKENS_PER_SEGMENT,
) -> None:
    """Write each document's token ids, followed by `end_id`, to a new or empty folder in ascending `doc_id` order.

    Texts are tokenized once, and the frequency table is computed over all tokens. The manifest is
    written last, so a folder without one is incomplete. Each file holds up to about `file_ids` tokens.

    A null or empty text produces only `end_id`. Null document ids sort last. Rows that share an id,
    including exact duplicates, are all written in token hash order and may span multiple tasks. Other
    columns are ignored. Empty input produces an empty stream.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise TableExistsError(f"{path} is not empty")
    token_dtype = tokenizer.narrow_type(end_id)
    tokens = materialize(_tokenize_docs(docs, tokenizer, end_id), compression="zstd")
    counts = _count_token_frequencies(
        tokens, token_dtype, max(tokenizer.n_ids, end_id + 1)
    )
    frequencies = rans.FrequencyTable.from_counts(counts).frequencies
    lower_bounds, start_offsets = _plan_ranges(
        tokens, max(1, min(ceil(counts.sum() / file_ids), n_tasks(spark)))
    )
    # The broadcast is small: one number per vocabulary entry and five per task.
    plan = spark.sparkContext.broadcast(
        {"frequencies": frequencies, "places": lower_bounds, "starts": start_offsets}
    )

    @arrow_udf("int")
    def get_range_id(sort_keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(plan.value["places"], _to_sort_keys(sort_keys), "right")
            - 1,
            pa.int32(),
        )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency_table = rans.FrequencyTable(plan.value["frequencies"])
        n_written = 0
        for segment in _batch_into_segments(
            batches, segment_ids * token_dtype.itemsize
        ):
            ids = flatten_bytes(segment["ids"])[0].view(token_dtype)
            start = int(plan.value["starts"][segment["range"][0].as_py()]) + n_written
            n_written += len(ids)
            yield pa.record_batch(
                {
                    "start": [start],
                    "stop": [start + len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(segment)], segment["doc_id"]
                    ),
                    "doc_tokens": pa.ListArray.from_arrays(
                        [0, len(segment)], segment["n_tokens"]
                    ),
                    "payload": [rans.encode(ids, frequency_table)],
                }
            )

    (
        tokens.withColumn("range", get_range_id("place"))
        .repartitionById(max(1, len(lower_bounds)), "range")
        .sortWithinPartitions(asc_nulls_last("doc_id"), "place")
        .drop("place")
        .mapInArrow(compress, _SEGMENT_SCHEMA)
        .write.option("maxRecordsPerFile", ceil(file_ids / segment_ids))
        .parquet(f"{path}/segments")
    )
    manifest = {
        "version": 1,
        "n_tokens": int(counts.sum()),
        "end_id": end_id,
        "frequencies": frequencies.tolist(),
    }
    folder.create_text(MANIFEST, json.dumps(manifest))


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read the documents that begin at a stream offset in [`start`, `stop`), or all documents by default.

    Returns `doc_id`, `start`, `n_tokens` and `ids` (little-endian unsigned 32-bit). Only the blocks
    containing those documents are decoded, and a checksum mismatch in any of them fails the read.
    """
    folder = Folder(spark, path)
    if not folder.has(MANIFEST):
        raise MissingInputError(f"no finished token files at {path}")
    manifest = json.loads(folder.read_text(MANIFEST))
    frequencies = np.array(manifest["frequencies"], np.uint32)
    stop = manifest["n_tokens"] if stop is None else stop

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency_table = rans.FrequencyTable(frequencies)
        for batch in batches:
            for segment in batch.to_struct_array():
                segment_start = segment["start"].as_py()
                offsets = lengths_to_offsets(segment["doc_tokens"].values.to_numpy())
                start_index, stop_index = np.searchsorted(
                    segment_start + offsets[:-1], [start, stop]
                )
                if start_index < stop_index:
                    offsets = offsets[start_index : stop_index + 1]
                    ids = rans.decode(
                        segment["payload"].as_py(),
                        frequency_table,
                        offsets[0],
                        offsets[-1],
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": segment["doc_ids"].values[start_index:stop_index],
                            "start": segment_start + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": to_binary_array(ids, offsets - offsets[0]),
                        }
                    )

    segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")
    overlapping_segments = segments.filter(
        (col("stop") > start) & (col("start") < stop)
    )
    return overlapping_segments.mapInArrow(
        decompress, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize_docs(
    docs: DataFrame, tokenizer: BroadcastTokenizer, end_id: int
) -> DataFrame:
    """Tokenize each row and add `place`, a unique sort key that defines the stream order."""
    token_dtype = tokenizer.narrow_type(end_id)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                ids, offsets = tokenizer.encoder().encode(batch["text"][chunk], end_id)
                packed_ids = to_binary_array(ids.astype(token_dtype), offsets)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "n_tokens": np.diff(offsets),
                        "ids": packed_ids,
                    }
                )

    texts = docs.select(doc_id(), sanitize_text().alias("text"))
    sort_key = struct(
        col("doc_id").isNull().alias("lacks_id"),
        doc_id_sort_key().alias("rank"),
        xxhash64("ids").alias("variant"),
        monotonically_increasing_id().alias("copy"),
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, n_tokens long, ids binary"
    ).withColumn("place", sort_key)


def _count_token_frequencies(
    tokens: DataFrame, token_dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count the occurrences of each token id across the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch["ids"]):
                local_counts += np.bincount(
                    flatten_bytes(batch["ids"][chunk])[0].view(token_dtype),
                    minlength=vocab_size,
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(local_counts), "n": local_counts[local_counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(count_partition, "id long, n long")
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _plan_ranges(tokens: DataFrame, n_ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each range partition's minimum sort key and stream offset, without reading token ids."""
    partitioned = tokens.select("place", "n_tokens").repartitionByRange(
        n_ranges, "place"
    )
    by_range = partitioned.groupBy(spark_partition_id().alias("range"))
    range_stats = (
        by_range.agg(F.min("place").alias("place"), F.sum("n_tokens").alias("n"))
        .toArrow()
        .sort_by("range")
    )
    return _to_sort_keys(range_stats["place"].combine_chunks()), lengths_to_offsets(
        range_stats["n"].to_numpy()
    )


def _to_sort_keys(structs: pa.StructArray) -> np.ndarray:
    """Convert structs to NumPy records that sort in the same order as in Spark."""
    return np.rec.fromarrays([np.asarray(field) for field in structs.flatten()])


def _batch_into_segments(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch documents into segments of about `target_bytes` bytes of token ids."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*buffer, batch])
        *full_segments, remainder = (
            rows[chunk] for chunk in iter_chunks(rows["ids"], target_bytes)
        )
        yield from full_segments
        buffer = [pa.concat_batches([remainder])]
    yield from buffer
