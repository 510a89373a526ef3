"""Substring deduplication that doubles the window length at each level.

A window can be a duplicate only if every shorter window within it is too. Each level therefore finds
the duplicate windows of one length and keeps only the passages they cover. The next level searches
those passages with windows twice as long, so only the first level scans the whole corpus.

Each level shuffles packets of windows twice: all windows are bucketed by fingerprint, then duplicates
are routed back to their documents. Each text chunk emits a fingerprint only once, so even a passage
found in a third of all documents does not skew a bucket. Pruning levels use 32-bit fingerprints,
since a false positive there only costs time. Levels that produce final results use 128 bits.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count, groupby, pairwise
from math import ceil
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    struct,
    when,
)

from yardbook.llm.batches import iter_chunks, find_run_starts
from yardbook.llm.documents import (
    MAX_DOC_ID,
    doc_id_sort_key,
    get_temp_column_names,
    text_hash,
    sanitize_text,
    with_computed_columns,
)
from yardbook.llm.word_windows import PACKET_SCHEMA, Windows, repack_packets
from yardbook.scratch import materialize, releasing_shuffles
from yardbook.session import n_tasks

WINDOW_WORDS = 20
FIRST_LEVEL_WORDS = 5

# Target bytes of a level's text per window bucket and per document group.
GROUP_BYTES = 8 << 20

# Maximum packets per chunk. With more buckets than this, multi-hop routing keeps packets from getting too small.
MAX_PARCELS = 4096

_DOC_KEY_COLUMNS = ["rank", "variant"]
_PASSAGE_SCHEMA = "doc long, position long, n_words long, text binary"
_SPANS_SCHEMA = "array<struct<start: long, stop: long>>"
_WORD_PATTERN = re.compile(rb"([^\x20\x09-\x0D]+)")

Ids = TypeVar("Ids", Column, np.ndarray)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, first_level: int = FIRST_LEVEL_WORDS
) -> DataFrame:
    """Remove from `text` every word covered by a sequence of `window` words that also occurs earlier.

    Words are split on ASCII whitespace and compared exactly. An earlier occurrence starts in a document
    with a smaller id, or at a lower offset in the same document. Windows are matched against the original
    input. Doubling stops when no candidates remain or at `window`, since any longer duplicate is covered
    by its windows of that length.

    Returns every row with its deduplicated text, `n_words` (before removal), `n_removed` and the `removed`
    spans as word offsets. Whitespace away from removed spans is preserved, as are null and empty texts.
    Null ids sort last. Duplicate rows count as one document and get the same result; different texts with
    the same id are ordered by hash. Existing columns with the output names are replaced and others are
    kept. Empty input produces empty output.
    """
    if not 1 <= first_level <= window:
        raise ValueError("the first level must have from one word to a whole window")
    lengths = [window]
    while lengths[0] // 2 >= first_level:
        lengths.insert(0, lengths[0] // 2)

    surrogate_keys = _SurrogateKeys(docs)
    candidates = surrogate_keys.first_level()
    for length, next_length in pairwise(lengths):
        if candidates.n_bytes:
            candidates = candidates.narrowed(length, min_words=next_length, wide=False)

    rank_col, variant_col, spans_col = get_temp_column_names(
        docs, *_DOC_KEY_COLUMNS, "spans"
    )
    duplicate_spans = (
        surrogate_keys.identified(candidates.later_spans(window))
        .select(*_DOC_KEY_COLUMNS, "spans")
        .toDF(rank_col, variant_col, spans_col)
    )
    keyed = docs.withColumns(
        {rank_col: doc_id_sort_key(), variant_col: surrogate_keys.variant}
    )
    # Avoid a broadcast join: the spans grow with the corpus and take ten times their stored size in memory.
    joined = keyed.join(duplicate_spans.hint("merge"), [rank_col, variant_col], "left")
    text = when(col("text").isNotNull(), sanitize_text()).cast("binary")
    schema = f"text string, n_words long, n_removed long, removed {_SPANS_SCHEMA}"
    return with_computed_columns(
        joined, _remove_spans_from_texts, schema, text, col(spans_col)
    ).drop(rank_col, variant_col, spans_col)


def find_duplicate_substrings(
    docs: DataFrame, first_level: int = FIRST_LEVEL_WORDS
) -> DataFrame:
    """Find duplicate spans, doubling the window until no candidates remain. Useful for choosing a window length.

    Returns `doc_id`, `window` and the `start` and `stop` word offsets of each maximal span in which every
    window of that length also occurs elsewhere, including first occurrences. Nulls, shared ids and
    duplicate rows are handled as in `remove_duplicate_substrings`.
    """
    surrogate_keys = _SurrogateKeys(docs)
    candidates = surrogate_keys.first_level()
    length = first_level
    level_results = []
    while candidates.n_bytes or not level_results:
        candidates = candidates.narrowed(length, min_words=length, wide=True)
        level_results.append(candidates.passages.withColumn("window", lit(length)))
        length *= 2
    return surrogate_keys.identified(
        reduce(DataFrame.unionByName, level_results)
    ).select(
        nullif("rank", lit(MAX_DOC_ID)).alias("doc_id"),
        "window",
        col("position").alias("start"),
        (col("position") + col("n_words")).alias("stop"),
    )


class _SurrogateKeys:
    """Assigns each distinct document a surrogate key, `doc`, that increases with its id.

    Unique ids are used directly. If any rows share an id, the distinct pairs of id (`rank`)
    and text hash (`variant`) are sorted and assigned increasing keys.
    """

    def __init__(self, docs: DataFrame):
        self._ids_are_unique = (
            docs.groupBy(doc_id_sort_key()).count().filter(col("count") > 1).isEmpty()
        )
        self.variant = lit(0) if self._ids_are_unique else text_hash()
        texts = docs.select(
            doc_id_sort_key(), self.variant, sanitize_text().cast("binary")
        ).toDF(*_DOC_KEY_COLUMNS, "text")
        if self._ids_are_unique:
            self._texts = texts.withColumn("doc", col("rank"))
        else:
            sorted_keys = (
                texts.select(_DOC_KEY_COLUMNS).distinct().orderBy(_DOC_KEY_COLUMNS)
            )
            key_mapping = _materialize_compressed(
                sorted_keys.withColumn("doc", monotonically_increasing_id())
            )
            self._texts = _materialize_compressed(
                texts.dropDuplicates(_DOC_KEY_COLUMNS).join(
                    key_mapping, _DOC_KEY_COLUMNS
                )
            )

    def first_level(self) -> _CandidatePassages:
        return _CandidatePassages(
            self._texts.select("doc", lit(0).cast("long").alias("position"), "text")
        )

    def identified(self, rows: DataFrame) -> DataFrame:
        """Add the `rank` and `variant` that correspond to each row's `doc` key."""
        if self._ids_are_unique:
            return rows.withColumns({"rank": col("doc"), "variant": self.variant})
        return rows.join(self._texts.select("doc", *_DOC_KEY_COLUMNS), "doc")


class _CandidatePassages:
    """Passages that may still contain a duplicate, with columns `doc`, `position` (first word offset) and `text`."""

    def __init__(self, passages: DataFrame):
        self.passages = passages
        self.n_bytes = passages.agg(F.sum(octet_length("text"))).first()[0] or 0
        self.n_groups = max(
            n_tasks(passages.sparkSession), ceil(self.n_bytes / GROUP_BYTES)
        )

    def narrowed(self, length: int, min_words: int, wide: bool) -> _CandidatePassages:
        """Return passages of at least `min_words` words in which every window of `length` words is duplicated."""

        def extract_candidates(passages: pa.Table, packets: pa.Table) -> pa.Table:
            spans = Windows.unpack(packets).stretches(length, step=1)
            return _extract_spans(
                passages, spans[spans[:, 2] - spans[:, 1] >= min_words]
            )

        # Materialize the small set of duplicates to release the full window shuffle before shuffling the texts.
        duplicate_windows = _materialize_compressed(
            _find_duplicate_windows(
                self.passages, self.n_groups, length, wide, later_only=False
            )
        )
        keyed_passages = self.passages.select(
            _doc_group_id(col("doc"), self.n_groups).alias("target"),
            struct("doc", "position").alias("place"),
            col("text").alias("words"),
        )
        cogrouped = keyed_passages.groupBy("target").cogroup(
            duplicate_windows.groupBy("target")
        )
        return _CandidatePassages(
            _materialize_compressed(
                cogrouped.applyInArrow(extract_candidates, _PASSAGE_SCHEMA)
            )
        )

    def later_spans(self, length: int) -> DataFrame:
        """Return each document's spans covered by windows that also occur earlier, omitting documents with none."""

        def collect_spans(packets: pa.Table) -> pa.Table:
            doc, start, stop = Windows.unpack(packets).stretches(length, step=length).T
            run_starts = find_run_starts(doc)
            spans = pa.StructArray.from_arrays([start, stop], ["start", "stop"])
            spans_by_doc = pa.ListArray.from_arrays(
                np.append(run_starts, len(doc)).astype(np.int32), spans
            )
            return pa.table({"doc": doc[run_starts], "spans": spans_by_doc})

        later_occurrences = _find_duplicate_windows(
            self.passages, self.n_groups, length, wide=True, later_only=True
        )
        return _materialize_compressed(
            later_occurrences.groupBy("target").applyInArrow(
                collect_spans, f"doc long, spans {_SPANS_SCHEMA}"
            )
        )


def _find_duplicate_windows(
    passages: DataFrame, n_groups: int, length: int, wide: bool, later_only: bool
) -> DataFrame:
    """Return duplicate window locations as packets keyed by document group. `later_only` omits first occurrences."""
    n_hops = next(hops for hops in count(1) if MAX_PARCELS**hops >= n_groups)
    first_stride, *remaining_strides = (
        ceil(n_groups ** (1 / n_hops)) ** hop for hop in reversed(range(n_hops))
    )

    def pack_duplicates(
        windows: Windows, is_later: np.ndarray, is_duplicate: np.ndarray
    ) -> pa.RecordBatch:
        locations = windows.places.compress(
            is_later if later_only else is_duplicate, axis=1
        )
        return Windows(locations).pack(
            _doc_group_id(locations[0], n_groups), first_stride
        )

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                windows = Windows.of(batch[chunk], length, wide)
                is_later, is_duplicate = windows.compare()
                yield pack_duplicates(windows, is_later, is_duplicate)
                locations = windows.places.compress(~is_later, axis=1)
                fingerprints = windows.prints.compress(~is_later, axis=1)
                buckets = (fingerprints[0] >> 32) % n_groups
                yield Windows(
                    locations, fingerprints if wide else fingerprints.astype(np.uint32)
                ).pack(buckets, first_stride)

    def find_bucket_duplicates(packets: pa.Table) -> pa.Table:
        windows = Windows.unpack(packets.filter(packets["prints"].is_valid()), wide)
        local_duplicates = packets.filter(packets["prints"].is_null())
        return pa.concat_tables(
            [local_duplicates, pa.table(pack_duplicates(windows, *windows.compare()))]
        )

    window_packets = passages.select("doc", "position", "text").mapInArrow(
        emit_windows, PACKET_SCHEMA
    )
    duplicate_packets = (
        _route_packets(window_packets, remaining_strides, wide)
        .groupBy("target")
        .applyInArrow(find_bucket_duplicates, PACKET_SCHEMA)
    )
    return _route_packets(duplicate_packets, remaining_strides)


def _route_packets(
    packets: DataFrame, strides: Sequence[int], wide: bool | None = None
) -> DataFrame:
    """Route multi-target packets to their final targets, with one shuffle per stride."""
    if not strides:
        return packets

    def repack(packet_group: pa.Table) -> pa.Table:
        return repack_packets(packet_group, strides[0], wide)

    return _route_packets(
        packets.groupBy("target").applyInArrow(repack, PACKET_SCHEMA), strides[1:], wide
    )


def _doc_group_id(doc: Ids, n_groups: int) -> Ids:
    """Hash documents into groups with one Lehmer generator step, which gives the same result in Spark and NumPy."""
    prime = 2**31 - 1
    return (doc % prime + prime) * 48271 % prime % n_groups


def _materialize_compressed(rows: DataFrame) -> DataFrame:
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows, compression="zstd")


def _extract_spans(passages: pa.Table, spans: np.ndarray) -> pa.Table:
    """Extract each span's words from the last passage that starts at or before it."""
    row_by_location = {
        (location["doc"], location["position"]): row
        for row, location in enumerate(passages["place"].to_pylist())
    }
    locations, texts = sorted(row_by_location), []
    for location, passage_spans in groupby(
        spans.tolist(),
        lambda span: locations[bisect_right(locations, tuple(span[:2])) - 1],
    ):
        words = passages["words"][row_by_location[location]].as_py().split()
        texts.extend(
            b" ".join(words[start - location[1] : stop - location[1]])
            for _, start, stop in passage_spans
        )
    doc, start, stop = spans.T
    return pa.table(
        {
            "doc": doc,
            "position": start,
            "n_words": stop - start,
            "text": pa.array(texts, pa.binary()),
        }
    )


def _remove_spans_from_texts(texts: pa.Array, cuts: pa.Array) -> Iterator[tuple]:
    for text_scalar, spans_scalar in zip(texts, cuts):
        text, spans = text_scalar.as_py(), [
            (span["start"], span["stop"]) for span in spans_scalar.as_py() or []
        ]
        n_removed = sum(stop - start for start, stop in spans)
        yield _remove_spans(text, spans) if spans else text, len(
            (text or b"").split()
        ), n_removed, spans


def _remove_spans(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    """Remove word spans, keeping the outer whitespace at either end of the text and otherwise the side with more newlines."""
    parts = _WORD_PATTERN.split(text)
    for start, stop in spans:
        before, after = parts[2 * start], parts[2 * stop]
        if start == 0:
            separator = before
        elif 2 * stop + 1 == len(parts):
            separator = after
        else:
            separator = max(
                before, after, key=lambda whitespace: whitespace.count(b"\n")
            )
        parts[2 * start : 2 * stop + 1] = [separator] + [b""] * (2 * (stop - start))
    return b"".join(parts)
