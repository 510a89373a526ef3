"""A static range asymmetric numeral system (rANS) codec for token ids.

Based on Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014).
A payload contains equal-sized blocks that share a frequency table but are otherwise independent:

    header       magic, table checksum, number of ids, blocks, steps and lanes
    checkpoints  per block: word offset, CRC-32 of the ids, lane states
    words        the 32-bit words of all blocks

Id i of a block belongs to lane i mod lanes, and the lanes' words are interleaved in the order the
decoder reads them. Each step is vectorized across all lanes of all blocks.
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

from yardbook.llm.batches import lengths_to_offsets
from yardbook.llm.tokens import ID_TYPE

LANES = 32
BLOCK_IDS = 1 << 15

_MAGIC = b"rAN1"
_HEADER_FORMAT = "<4sIQIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_WORD_DTYPE = np.dtype("<u4")

# Renormalization keeps each state in [2 ** 31, 2 ** 63) between steps.
_MIN_STATE = 1 << 31


class CorruptPayloadError(ValueError):
    """Raised when a payload is corrupt or was encoded with a different frequency table."""


class FrequencyTable:
    """Integer frequencies per token id that sum to a power of two. Ids with frequency 0 cannot be encoded."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, np.int64)
        self.starts = lengths_to_offsets(self.frequencies)
        self.precision = int(self.starts[-1]).bit_length() - 1
        self.checksum = zlib.crc32(self.frequencies.astype(_WORD_DTYPE))
        if not 1 <= self.precision <= 31 or self.starts[-1] != 1 << self.precision:
            raise ValueError(
                "frequencies must add up to a power of two from 2 to 2 ** 31"
            )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Scale counts to total at least 16 times the vocabulary size, giving each observed id at least one slot."""
        n_slots = 16 << len(counts).bit_length()
        is_observed = counts > 0
        frequencies = is_observed + (
            counts / max(1, counts.sum()) * (n_slots - is_observed.sum())
        ).astype(np.int64)
        frequencies[counts.argmax()] += n_slots - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        n_ids = len(self.frequencies)
        return np.repeat(
            np.arange(n_ids, dtype=np.min_scalar_type(n_ids)), self.frequencies
        )


def encode(
    ids: np.ndarray,
    table: FrequencyTable,
    block_ids: int = BLOCK_IDS,
    lanes: int = LANES,
) -> bytes:
    """Encode one or more ids into a payload with about `block_ids` ids per block, padding with the last id."""
    n_blocks = -(-len(ids) // block_ids)
    n_steps = -(-len(ids) // (n_blocks * lanes))
    padded_ids = np.pad(
        ids.astype(ID_TYPE), (0, n_blocks * n_steps * lanes - len(ids)), "edge"
    )
    if not table.frequencies[padded_ids].all():
        raise ValueError("an id has frequency 0")
    blocks = padded_ids.reshape(n_blocks, n_steps, lanes)

    states = np.full((n_blocks, lanes), _MIN_STATE, np.int64)
    words = np.empty(blocks.shape, _WORD_DTYPE)
    emit_mask = np.empty(blocks.shape, bool)
    for step in reversed(range(n_steps)):
        symbols = blocks[:, step].astype(np.intp)
        frequency = table.frequencies[symbols]
        needs_renorm = states >> (63 - table.precision) >= frequency
        words[:, step], emit_mask[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(
            np.where(needs_renorm, states >> 32, states), frequency
        )
        states = (quotient << table.precision) + remainder + table.starts[symbols]

    checkpoints = np.empty(n_blocks, _checkpoint_dtype(lanes))
    checkpoints["offset"] = lengths_to_offsets(emit_mask.sum(axis=(1, 2)))[:-1]
    checkpoints["crc32"] = [zlib.crc32(block) for block in blocks]
    checkpoints["states"] = states
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, table.checksum, len(ids), n_blocks, n_steps, lanes
    )
    return header + checkpoints.tobytes() + words[emit_mask].tobytes()


def decode(
    payload: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the ids in [start, stop). Only blocks overlapping that range are decoded and verified by checksum."""
    if len(payload) < _HEADER_BYTES or struct.unpack_from(_HEADER_FORMAT, payload)[
        :2
    ] != (_MAGIC, table.checksum):
        raise CorruptPayloadError("not a payload of this frequency table")
    n_ids, n_blocks, n_steps, lanes = struct.unpack_from(_HEADER_FORMAT, payload)[2:]
    stop = n_ids if stop is None else stop
    block_size = n_steps * lanes
    words_offset = _HEADER_BYTES + n_blocks * _checkpoint_dtype(lanes).itemsize
    if (
        not stop <= n_ids <= n_blocks * block_size
        or len(payload) < words_offset
        or len(payload) % _WORD_DTYPE.itemsize
    ):
        raise CorruptPayloadError("the payload is cut short")
    first_block = start // block_size
    checkpoints = np.frombuffer(
        payload, _checkpoint_dtype(lanes), n_blocks, _HEADER_BYTES
    )
    checkpoints = checkpoints[first_block : -(-stop // block_size)]

    # Prepend a sentinel word so `last_read` can point before a block's first word, even if there are no words.
    words = np.concatenate(
        [
            np.zeros(1, _WORD_DTYPE),
            np.frombuffer(payload, _WORD_DTYPE, offset=words_offset),
        ]
    )
    states = checkpoints["states"].copy()
    last_read = checkpoints["offset"].astype(np.int64)[:, None]
    blocks = np.empty((len(checkpoints), n_steps, lanes), ID_TYPE)
    for step in range(n_steps):
        slots = states & ((1 << table.precision) - 1)
        blocks[:, step] = symbols = table.id_of_slot[slots].astype(np.intp)
        states = (
            table.frequencies[symbols] * (states >> table.precision)
            + slots
            - table.starts[symbols]
        )
        needs_renorm = states < _MIN_STATE
        read_positions = last_read + needs_renorm.cumsum(axis=1)
        states = np.where(
            needs_renorm, states << 32 | words.take(read_positions, mode="clip"), states
        )
        last_read = read_positions[:, -1:]

    if (states != _MIN_STATE).any() or [
        zlib.crc32(block) for block in blocks
    ] != checkpoints["crc32"].tolist():
        raise CorruptPayloadError("a block does not match its checksum")
    return blocks.reshape(-1)[
        start - first_block * block_size : stop - first_block * block_size
    ]


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype([("offset", "<u4"), ("crc32", "<u4"), ("states", "<i8", (lanes,))])
