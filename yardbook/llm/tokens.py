"""Batch tokenization with the `tokenizers` library, using definitions broadcast to executors."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from yardbook.llm.batches import to_binary_array, lengths_to_offsets, flatten_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_DEFINITION_BYTES = 64 << 20
REMEMBERED_WORDS = 1 << 20
WORDS_PER_CALL = 256

# Binary columns store token ids as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Pre-tokenizer pattern for BPE vocabularies with an end-of-word suffix. Matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

# Byte classes, numbered to match the pattern's capture groups.
_CONTROL, _GAP, _MARK, _LETTER, _OTHER = range(1, 6)
_BYTE_CLASS_PATTERN = (
    rb'([\x00-\x09\x0B-\x1F])|([ \n])|([.,;:!?"()*#$%&])|([A-Za-z])|(.)'
)
_BYTE_CLASSES = bytes(
    re.match(_BYTE_CLASS_PATTERN, bytes([byte])).lastindex for byte in range(256)
)
_PLAIN_WORD_PATTERN = r"^[ \n]\p{L}+$"


class BroadcastTokenizer:
    """Reads a tokenizer file once and broadcasts it, so executors do not need access to the file.

    `folder` defaults to the environment variable TOKENIZER_DIR. Truncation and padding are never applied.
    """

    def __init__(self, spark: SparkSession, file_name: str, folder: str | None = None):
        path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file_name)
        if path.stat().st_size > MAX_DEFINITION_BYTES:
            raise ValueError(f"{path} is too large to broadcast")
        definition = path.read_text(encoding="utf-8")
        settings = json.loads(definition)
        self.n_ids = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        self.is_byte_level_bpe = _is_byte_level_bpe(settings)
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._by_word = self.is_byte_level_bpe or _is_word_end_bpe(settings)

    def narrow_type(self, end_id: int) -> np.dtype:
        """Return the smallest dtype (uint16 or uint32) that fits every token id, to reduce shuffle size."""
        return np.dtype("<u2") if max(self.n_ids - 1, end_id) < 1 << 16 else ID_TYPE

    def encoder(self) -> Encoder:
        """Return this process's encoder, stored in the broadcast value so its word cache persists across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"], self._by_word)
        return state["encoder"]


class Encoder:
    """Produces the same ids as `tokenizers` with `add_special_tokens=False`, many times faster.

    If the tokenizer is guaranteed to encode words independently, texts are split into words and looked
    up in a cache of about a million entries; only cache misses reach the library. Any other tokenizer
    receives whole texts.
    """

    def __init__(self, definition: str, by_word: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def encode_one(self, text: bytes) -> np.ndarray:
        """Encode one UTF-8 text with the underlying tokenizer, bypassing the word cache."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending `end_id` to each text if given."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            _word_end_mask(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded_words = (
            self._recall(words.dictionary)
            if self._by_word
            else self._encode_each(words.dictionary.to_pylist())
        )
        id_bytes, word_offsets = flatten_bytes(encoded_words.take(words.indices))
        ids = id_bytes.view(ID_TYPE)
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The decoded bytes of each token in a byte-level vocabulary, indexed by token id."""
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        unicode_to_byte = {
            0x100 + n: byte
            for n, byte in enumerate(sorted(set(range(0x100)).difference(printable)))
        }
        return pa.array(
            [
                token.translate(unicode_to_byte).encode("latin-1")
                for token in self._tokens
            ]
        )

    @cached_property
    def token_lengths(self) -> np.ndarray:
        return pc.binary_length(self.token_bytes).to_numpy()

    @cached_property
    def longest_added_token(self) -> int:
        return max(
            (
                len(token.content)
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
            default=0,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of the given distinct words, encoding and caching any misses."""
        if (
            len(self._words) > REMEMBERED_WORDS
            or self._word_ids.nbytes > 32 * REMEMBERED_WORDS
        ):
            most_used = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._words, self._word_ids = self._words.take(
                most_used
            ), self._word_ids.take(most_used)
            self._uses = self._uses[most_used] // 2
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(
                words.take(misses).cast(pa.string()), _PLAIN_WORD_PATTERN
            )
        )
        misses = np.concatenate([misses[is_plain], misses[~is_plain]])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        plain_words, other_words = np.split(
            new_words.to_numpy(zero_copy_only=False), [is_plain.sum()]
        )
        self._word_ids = pa.concat_arrays(
            [
                self._word_ids,
                *map(self._encode_in_a_row, batched(plain_words, WORDS_PER_CALL)),
                *map(self._encode_each, batched(other_words, WORDS_PER_CALL)),
            ]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.concatenate([self._uses, np.zeros(len(misses), np.int32)])
        self._uses[cache_indices] += 1
        return self._word_ids.take(cache_indices)

    def _encode_in_a_row(self, words: Sequence[bytes]) -> pa.Array:
        """Encode plain words as one text (twice as fast), then split the ids by end-of-word suffix or byte length."""
        ids = self.encode_one(b"".join(words))
        if self._ends_word.any():
            token_offsets = lengths_to_offsets(self._ends_word[ids])
            word_offsets = np.arange(len(words) + 1)
        else:
            token_offsets = lengths_to_offsets(self.token_lengths[ids])
            word_offsets = lengths_to_offsets(list(map(len, words)))
        if token_offsets[-1] != word_offsets[-1]:
            return self._encode_each(words)
        return to_binary_array(ids, np.searchsorted(token_offsets, word_offsets))

    def _encode_each(self, texts: Sequence[bytes]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return to_binary_array(ids, lengths_to_offsets(list(map(len, encodings))))

    @cached_property
    def _tokens(self) -> list[str]:
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        return [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = self._tokenizer.model.end_of_word_suffix
        return np.array(
            [bool(suffix) and token.endswith(suffix) for token in self._tokens]
        )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Flag offsets that definitely end a word: a space or newline after a visible character, or punctuation after a letter."""
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = (before >= _MARK) & (after == _GAP) | (before == _LETTER) & (
        after == _MARK
    )
    non_ascii_offsets = np.flatnonzero(data >= 0x80)
    is_word_end[
        non_ascii_offsets[np.isin(data[non_ascii_offsets - 1], _WIDE_SPACE_BYTES)] + 1
    ] = False
    return is_word_end


def _is_plain_bpe(settings: dict) -> bool:
    """Return whether BPE merges alone determine the ids and all added tokens are bracketed ASCII, matched literally."""
    model = settings["model"]
    added_tokens = settings["added_tokens"]
    return (
        model.get("type") == "BPE"
        and not (model.get("dropout") or model.get("ignore_merges"))
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII)
            for token in added_tokens
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        )
    )


def _is_byte_level_bpe(settings: dict) -> bool:
    """Return whether the tokenizer is plain BPE that splits on the byte-level pattern and preserves the exact input bytes."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        _is_plain_bpe(settings)
        and not (
            settings["normalizer"]
            or model.get("end_of_word_suffix")
            or model.get("continuing_subword_prefix")
        )
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )


def _is_word_end_bpe(settings: dict) -> bool:
    """Return whether the tokenizer is plain BPE that normalizes text per character and then splits it into words."""
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    expected_normalizers = [{"type": "NFC"}, collapse_whitespace, {"type": "Lowercase"}]
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return (
        _is_plain_bpe(settings)
        and (settings["normalizer"] or {}).get("normalizers") == expected_normalizers
        and (settings["pre_tokenizer"] or {}).get("pretokenizers", [])[:1]
        == [word_split]
    )
