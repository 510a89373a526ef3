"""Word n-gram windows stored as NumPy arrays, and their serialization into compact packets for shuffling."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh3_64_intdigest

from yardbook.llm.batches import lengths_to_offsets, find_run_starts, iter_runs

PACKET_SCHEMA = "target long, places binary, prints binary, onward binary"

# The two odd multipliers of the SplitMix64 finaliser, one for each 64-bit half of a fingerprint.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class Windows:
    """A batch of word windows, with one array column per window.

    `places` holds the start locations as a row of document IDs and a row of word positions.
    `prints` optionally holds the fingerprints, with one row per fingerprint component.
    """

    places: np.ndarray
    prints: np.ndarray | None = None

    @classmethod
    def of(cls, passages: pa.RecordBatch, window_size: int, wide: bool) -> Windows:
        """Build all full-length windows of each passage. Fingerprints are 128-bit if `wide`, otherwise 64-bit."""
        passage_hashes = [
            np.fromiter(map(xxh3_64_intdigest, text.as_py().split()), np.uint64)
            for text in passages["text"]
        ]
        n_words = np.array([len(hashes) for hashes in passage_hashes])
        n_windows = np.maximum(n_words - window_size + 1, 0)
        passage_idx = np.repeat(np.arange(len(passages)), n_windows)
        offsets = (
            np.arange(len(passage_idx)) - lengths_to_offsets(n_windows)[passage_idx]
        )
        word_hashes = np.concatenate(passage_hashes)
        starts = lengths_to_offsets(n_words)[passage_idx] + offsets
        return cls(
            np.stack(
                [
                    passages["doc"].to_numpy()[passage_idx],
                    passages["position"].to_numpy()[passage_idx] + offsets,
                ]
            ),
            np.stack(
                [
                    _compute_fingerprints(word_hashes, window_size, multiplier)[starts]
                    for multiplier in _HASH_MULTIPLIERS[: 1 + wide]
                ]
            ),
        )

    @classmethod
    def unpack(cls, packets: pa.Table, wide: bool | None = None) -> Windows:
        """Deserialize windows from packets. `wide` sets the fingerprint width; if None, only locations are read."""
        locations = _unpack_column(packets["places"], n_rows=2)
        if wide is None:
            return cls(locations)
        n_rows, dtype = (2, np.uint64) if wide else (1, np.uint32)
        fingerprints = (
            np.frombuffer(packet.as_py(), dtype).reshape(n_rows, -1)
            for packet in packets["prints"]
        )
        return cls(locations, _concat_columns(fingerprints, n_rows, dtype))

    def pack(self, targets: np.ndarray, stride: int = 1) -> pa.RecordBatch:
        """Serialize the windows into one packet per distinct target, using about two bytes per location.

        If `stride` is greater than 1, that many consecutive targets share a packet. The packet is
        sent to an arbitrary target in the group, which forwards the windows with `repack_packets`.
        """
        order = np.argsort(
            targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
        )
        targets, locations = targets[order].astype(np.int64), self.places.take(
            order, axis=1
        )
        destinations = (
            targets // stride * stride
            + xxh3_64_intdigest(locations[:, :1].tobytes()) % stride
        )
        runs = list(iter_runs(destinations))
        compress = zstandard.ZstdCompressor(1).compress
        payloads = {
            "places": (
                compress(_encode_byte_planes(locations[:, run])) for run in runs
            ),
            "prints": (
                (
                    None
                    if self.prints is None
                    else self.prints.take(order[run], 1).tobytes()
                )
                for run in runs
            ),
            "onward": (
                (
                    None
                    if stride == 1
                    else compress(_encode_byte_planes(targets[None, run]))
                )
                for run in runs
            ),
        }
        columns = {
            name: pa.array(values, pa.binary()) for name, values in payloads.items()
        }
        return pa.record_batch(
            {"target": destinations[find_run_starts(destinations)], **columns}
        )

    def compare(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: windows with a duplicate at an earlier location, and with one at any other location."""
        order = np.argsort(self.prints[0])
        sorted_fingerprints = self.prints.take(order, axis=1)
        run_starts = find_run_starts(*sorted_fingerprints)
        if len(run_starts) != len(find_run_starts(sorted_fingerprints[0])):
            order = np.lexsort(self.prints)
            run_starts = find_run_starts(*self.prints.take(order, axis=1))
        run_lengths = np.diff(run_starts, append=len(order))
        order = order[np.repeat(run_lengths > 1, run_lengths)]
        run_lengths = run_lengths[run_lengths > 1]
        run_starts = lengths_to_offsets(run_lengths)[:-1]

        is_later = np.zeros(len(order), bool)
        for coordinate in self.places.take(order, axis=1):
            run_min = np.minimum.reduceat(
                np.where(is_later, np.iinfo(np.int64).max, coordinate), run_starts
            )
            is_later |= coordinate != np.repeat(run_min, run_lengths)
        has_earlier_duplicate, has_duplicate = np.zeros((2, self.places.shape[1]), bool)
        has_earlier_duplicate[order], has_duplicate[order] = is_later, np.repeat(
            np.logical_or.reduceat(is_later, run_starts), run_lengths
        )
        return has_earlier_duplicate, has_duplicate

    def stretches(self, window_size: int, step: int) -> np.ndarray:
        """Merge windows that start at most `step` words apart into spans, as (document, start, stop) rows."""
        doc, position = self.places.take(np.lexsort(self.places[::-1]), axis=1)
        is_span_start = np.ones(len(doc), bool)
        is_span_start[1:] = (doc[1:] != doc[:-1]) | (np.diff(position) > step)
        return np.stack(
            [
                doc[is_span_start],
                position[is_span_start],
                position[np.roll(is_span_start, -1)] + window_size,
            ],
            axis=1,
        )


def repack_packets(
    packets: pa.Table, stride: int, wide: bool | None = None
) -> pa.Table:
    """Repack multi-target packets with a smaller stride.

    If `wide` is not None, packets without fingerprints pass through unchanged.
    """
    passthrough = packets[:0]
    if wide is not None:
        packets, passthrough = packets.filter(
            packets["prints"].is_valid()
        ), packets.filter(packets["prints"].is_null())
    (targets,) = _unpack_column(packets["onward"], n_rows=1)
    return pa.concat_tables(
        [passthrough, pa.table(Windows.unpack(packets, wide).pack(targets, stride))]
    )


def _compute_fingerprints(
    word_hashes: np.ndarray, window_size: int, multiplier: int
) -> np.ndarray:
    n_windows = max(len(word_hashes) - window_size + 1, 0)
    fingerprints = np.zeros(n_windows, np.uint64)
    for offset in range(window_size if n_windows else 0):
        fingerprints += word_hashes[offset : offset + n_windows]
        fingerprints *= np.uint64(multiplier)
        fingerprints ^= fingerprints >> 31
    return fingerprints


def _encode_byte_planes(rows: np.ndarray) -> bytes:
    """Delta- and zigzag-encode each row, then split into byte planes, which are mostly zeros and compress well."""
    deltas = rows.copy()
    deltas[:, 1:] -= rows[:, :-1]
    return (
        (deltas << 1 ^ deltas >> 63)
        .astype("<i8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)
        .T.tobytes()
    )


def _decode_byte_planes(planes: bytes, n_rows: int) -> np.ndarray:
    encoded = (
        np.frombuffer(planes, np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<u8")
        .reshape(n_rows, -1)
    )
    return np.cumsum(
        (encoded >> 1).view(np.int64) ^ -(encoded & 1).view(np.int64), axis=1
    )


def _unpack_column(column: pa.ChunkedArray, n_rows: int) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    return _concat_columns(
        (_decode_byte_planes(decompress(packet.as_py()), n_rows) for packet in column),
        n_rows,
        np.int64,
    )


def _concat_columns(
    arrays: Iterable[np.ndarray], n_rows: int, dtype: type
) -> np.ndarray:
    return np.concatenate([np.zeros((n_rows, 0), dtype), *arrays], axis=1)
